"""Shared pieces of the streaming jobs.

All streams read a table folder as a file stream (new files are new input) and
write through either Spark's file sink or ``foreachBatch``. With
``foreachBatch`` every output of batch ``N`` goes to a ``batch_id=N`` folder
written in overwrite mode, so a batch that is replayed after a stop replaces
its own earlier attempt: outputs are exactly-once even though the batch runs
at-least-once. Progress lives in the query's checkpoint folder under the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratebook.session import checkpoint_root
from ratebook.sources.schemas import TABLES
from ratebook.sources.store import _hadoop_fs
from ratebook.sources.tables import table_path

BATCH_COL = "batch_id"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob that matches the table whether it is one file or a folder of files.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _stamp(spark: SparkSession, path: str, growing: bool) -> str:
    """Size and time of a table's files; of a folder that new files are added to, its name only."""
    fs, table = _hadoop_fs(spark, path)
    if not fs.exists(table) or (growing and fs.getFileStatus(table).isDirectory()):
        return path
    return " ".join([path, *sorted(
        f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}"
        for status in fs.listStatus(table))])


def work_dir(spark: SparkSession, job: str, folder: str, stream: str, *tables: str) -> str:
    """Stable folder for a job's checkpoint and outputs.

    The same job resumes where it stopped while more files of the table ``stream`` arrive in
    ``folder``. Where another of its ``tables`` changed, or a table that is one file was replaced,
    it starts anew.
    """
    source = "\n".join([_stamp(spark, table_path(folder, stream), True),
                        *[_stamp(spark, table_path(folder, table), False) for table in tables]])
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}-{digest}"


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        process: Callable[[DataFrame, int], None] | None = None,
                        sink_path: str | None = None) -> None:
    """Process everything available now, then stop (``trigger(availableNow=True)``).

    Either ``process`` is called per micro-batch (``foreachBatch``) or rows are
    appended to ``sink_path`` by the exactly-once file sink.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if process is not None:
        writer = writer.foreachBatch(process)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer.start().awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All complete batch outputs under ``path`` (optionally only of batches before ``before``).

    A batch that stopped while it was written has no success marker and is left out.
    """
    if not path_exists(spark, path):
        return None
    fs, folder = _hadoop_fs(spark, path)
    batches = [status.getPath() for status in fs.listStatus(folder)
               if status.getPath().getName().startswith(f"{BATCH_COL}=")]
    complete = [batch.toString() for batch in batches
                if (before is None or int(batch.getName().split("=")[1]) < before)
                and path_exists(spark, f"{batch.toString()}/_SUCCESS")]
    return spark.read.option("basePath", path).parquet(*complete) if complete else None
