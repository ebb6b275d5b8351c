"""Ingestion jobs for CSV files, spreadsheets, file directories and external databases."""

from millrace.plans.ingest.batches import batch_merge
from millrace.plans.ingest.images import (
    blob_table_load,
    blob_table_sync,
    labelled_file_index,
)
from millrace.plans.ingest.tabular import csv_to_parquet_landing, seed_load

__all__ = [
    "batch_merge",
    "blob_table_load",
    "blob_table_sync",
    "csv_to_parquet_landing",
    "labelled_file_index",
    "seed_load",
]
