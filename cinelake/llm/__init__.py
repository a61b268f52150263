"""Operators that prepare text corpora for training language models: formatting, fingerprints,
de-duplication, decontamination, mixing, page extraction, URL filters, licence scans and quality."""
