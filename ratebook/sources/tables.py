"""Typed reads of the input tables and a CSV loader with declared schemas."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.sources.schemas import TABLES
from ratebook.sources.store import TableStore


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """The set of input tables in one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             strict: bool = True, multiline: bool = False) -> DataFrame:
    """Positional CSV load with a header row skipped and a declared schema.

    Columns are bound by position (``enforceSchema``), so a header that spells a
    column differently still loads. An unquoted empty field is NULL while ``""``
    stays an empty string, and blanks around values are kept as data. ``strict`` fails on the first malformed row; since
    Spark only parses the columns a query reads, :func:`validate_csv` forces a
    full parse. ``multiline`` is only for files with quoted newlines, as it
    stops a file from being split across tasks.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("multiLine", multiline)
            .csv(path))


def import_files(store: TableStore, files: dict[str, str]) -> dict[str, str]:
    """Import CSV files into a store's tables, each whole or not at all.

    ``files`` maps table names to the paths of their files; quoted text may hold line breaks. A
    file with a malformed line leaves its table as it was, and the other files are imported all
    the same. Returns the reason for each table that was not imported. A file is read in one task,
    so large exports should be folders of several files.
    """
    refused = {}
    for name, path in files.items():
        if name not in TABLES:
            refused[name] = f"no such table; there are {', '.join(TABLES)}"
            continue
        try:
            # All columns are written, so all are parsed; the version counts once it is complete.
            store.publish(read_csv(store.spark, path, TABLES[name], multiline=True), name)
        except (PySparkException, Py4JJavaError) as error:
            causes = [line for line in str(error).splitlines() if line.startswith("Caused by: ")]
            refused[name] = causes[-1][len("Caused by: "):] if causes else str(error).splitlines()[0]
    return refused


def import_csv(spark: SparkSession, csv_path: str, name: str, tables_dir: str,
               strict: bool = True, multiline: bool = True) -> str:
    """Load a CSV export of table ``name`` with its declared schema and write it as
    ``<tables_dir>/<name>.parquet``, the layout every job reads.

    With ``strict`` the whole file is parsed first, so one malformed row stops
    the import before anything is written. ``multiline`` may be turned off for a
    large file without quoted line breaks, which is then read in several tasks.
    """
    df = read_csv(spark, csv_path, TABLES[name], strict=strict, multiline=multiline)
    if strict:
        validate_csv(df)
    target = table_path(tables_dir, name)
    df.write.mode("errorifexists").parquet(target)
    return target


def validate_csv(df: DataFrame) -> int:
    """Parse every column of every row (a strict load raises here); returns the row count."""
    # A checksum over every column keeps the optimiser from pruning the parse away
    # (a bare count would be answered without parsing any field).
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash(*df.columns).cast("long")).alias("h")).first()
    return row["n"]
