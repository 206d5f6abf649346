"""Schemas, typed table reads, CSV loading, the atomic table store and tables that grow by parts."""

from ratebook.sources.history import ExportHistory
from ratebook.sources.parts import PartedTable
from ratebook.sources.store import TableStore
from ratebook.sources.tables import (Tables, import_csv, import_files, read_csv, read_table,
                                     table_path, validate_csv)

__all__ = ["ExportHistory", "PartedTable", "TableStore", "Tables", "import_csv", "import_files",
           "read_csv", "read_table", "table_path", "validate_csv"]
