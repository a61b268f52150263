"""Multi-step jobs over the lake's zones: landing, cleaning and the report refresh."""
