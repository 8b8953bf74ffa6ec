"""Table readers, declared schemas, catalog statistics and the table writer."""

from costlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
