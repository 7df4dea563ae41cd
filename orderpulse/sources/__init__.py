"""Sources and sinks: table access, landing JSON and the shared output folder."""

from orderpulse.sources.tables import new_run_dir, read_table, shared_dir, table_path

__all__ = ["new_run_dir", "read_table", "shared_dir", "table_path"]
