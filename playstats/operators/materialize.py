"""Cutting lineage at small, reused intermediate results.

A relation that later steps use several times (a cohort decided by fallback
tiers, a numbered catalog) would otherwise be re-planned and re-run in every
use, subqueries included. ``materialize`` writes it once with a reliable
checkpoint into the cluster's shared checkpoint folder, so it also survives
the loss of the executors that computed it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from playstats.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, store it in the shared checkpoint folder and read it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a compressed table in a new folder of the shared storage, which is removed at the end of the block.

    It takes far fewer bytes than a checkpoint, and steps that want few of its rows skip most of the others if it is sorted.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(shared_dir(spark, "meanwhile", uuid.uuid4().hex))
    try:
        df.write.parquet(path.toString())
        yield spark.read.schema(df.schema).parquet(path.toString())
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
