"""Where data enters and leaves the lake: table scans, landed files, report tables, the feed."""

from cinelake.sources.files import CSV_OPTIONS, land_csv, land_json
from cinelake.sources.report_tables import CatalogReportStore, JdbcReportStore
from cinelake.sources.tables import read_table

__all__ = [
    "CSV_OPTIONS",
    "CatalogReportStore",
    "JdbcReportStore",
    "land_csv",
    "land_json",
    "read_table",
]
