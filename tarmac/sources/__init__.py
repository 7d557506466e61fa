"""Readers, writers, table profiles and the job output folder."""

from tarmac.sources.profile import schema_profile
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import (
    read_table,
    scan_csv,
    scan_parquet,
    table_path,
    write_csv,
    write_table,
)

__all__ = [
    "output_folder",
    "read_table",
    "scan_csv",
    "scan_parquet",
    "schema_profile",
    "table_path",
    "write_csv",
    "write_table",
]
