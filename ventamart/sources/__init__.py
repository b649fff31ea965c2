"""Sources: declared schemas, Parquet table readers and a partitioned JDBC reader/writer."""

from .schemas import REQUIRED_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES
from .tables import SalesSource, read_table, register_views, table_path

__all__ = ["REQUIRED_COLUMNS", "SOURCE_SCHEMAS", "SOURCE_TABLES", "SalesSource",
           "read_table", "register_views", "table_path"]
