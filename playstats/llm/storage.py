"""Intermediate results and files in the cluster's shared folder.

Results that later steps read more than once are written there as compressed
Parquet. Unlike a checkpoint, a stored table has a known size, so Spark
decides from it whether a join can broadcast it. Every folder is new, and
Hadoop removes it when the application ends.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from playstats.session import shared_dir


def _new_folder(spark: SparkSession):
    """A new folder as a Hadoop path with its file system, to be deleted at the application's end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(shared_dir(spark, "text-tables", uuid.uuid4().hex))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path, files


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return it as read from there."""
    path, _ = _new_folder(df.sparkSession)
    table = f"{path.toString()}/rows"
    df.write.option("compression", "zstd").parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished steps now.

    It does so once the driver has collected the steps as garbage, which can
    take half an hour; until then, disks would hold the files of all steps.
    """
    gc.collect()
    spark._jvm.System.gc()


def share_file(spark: SparkSession, content: bytes) -> str:
    """Give every executor a local copy of ``content``; tasks open it at ``SparkFiles.get(name)``."""
    path, files = _new_folder(spark)
    name = f"{uuid.uuid4().hex}.bin"
    target = spark._jvm.org.apache.hadoop.fs.Path(path, name)
    out = files.create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(target.toString())
    return name
