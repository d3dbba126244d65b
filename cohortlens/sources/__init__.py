"""Readers, scans and ingestion of the trial exports."""

from cohortlens.sources.tables import export_order, fresh_path, output_root, read_table, table_path

__all__ = ["export_order", "fresh_path", "output_root", "read_table", "table_path"]
