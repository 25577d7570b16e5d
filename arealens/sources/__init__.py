"""Readers and writers: landed tables, stage tables, CSV exports and zipped archives."""

from arealens.sources.csv_io import export_csv, read_csv_typed, scan_csv
from arealens.sources.store import StageRun, StageStore, checkpoint_root, ensure_checkpoint_dir
from arealens.sources.tables import RAW_TABLES, RawTables, read_table, table_path

__all__ = [
    "RAW_TABLES",
    "RawTables",
    "StageRun",
    "StageStore",
    "checkpoint_root",
    "ensure_checkpoint_dir",
    "export_csv",
    "read_csv_typed",
    "read_table",
    "scan_csv",
    "table_path",
]
