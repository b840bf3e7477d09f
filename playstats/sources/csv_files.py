"""Headered CSV result folders: writing analysis results and reading them back.

Results replace earlier output (``mode("overwrite")``). A single-file result is
shuffled to one partition right before the write, so the analysis itself
still runs at full parallelism and only the final writer is a single task.
Doubles are written in their shortest exact form and round-trip exactly.
NULL is written as an empty field and an empty string as ``""``; Spark's CSV
reader reads both back as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.sources.tables import PLAYS_SCHEMA, TRACKS_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Titles can carry edge spaces, which are part of the value.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Wall-clock times with microseconds; files with whole seconds read too.
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


# A quoted title can hold a line break, so a file is read as a whole and never
# split; files are kept to this many rows instead.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, sort_by: Sequence[Column | str] | None = None
) -> None:
    """Replace ``path`` with ``df`` as headered CSV.

    ``sort_by`` keeps the rows ordered across the part files (range-partitioned
    sort); with ``single_file`` the one part file is sorted.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    most = 0 if single_file else ROWS_PER_FILE
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", most).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema.

    ``enforceSchema=false`` checks the header names against the schema, so a
    file whose columns come in another order is an error, not a silent swap.
    Malformed values become NULL rather than failing the job.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def _inferred_types(spark: SparkSession, path: str, multi_line: bool) -> dict[str, T.DataType]:
    """The type that Spark infers for each column, at the cost of an extra pass over the files."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("inferSchema", "true")
    return {field.name: field.dataType for field in reader.csv(path).schema}


def read_logs(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """A play log in headered CSV files, split among tasks; its fields hold no line breaks.

    Columns are found by their header names, in any order that the files share.
    The play time may be called ``played_at`` or ``timestamp``. A log without
    ``ingested_at`` gets NULL there, and so does a malformed time or duration.
    With ``infer_schema``, further columns are kept with the types that Spark
    infers. Those of the log keep theirs, so that an id such as ``02865742``
    stays text and every analysis finds its columns.
    """
    text = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)
    found = {name.strip("\ufeff").lower(): F.col(f"`{name}`") for name in text.columns}
    found.setdefault("played_at", found.get("timestamp"))

    def value(field: T.StructField) -> Column:
        column = found.get(field.name)
        if column is None:
            column = F.lit(None)
        elif field.dataType == T.TimestampNTZType():
            column = F.when(column.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"), column)
        return column.try_cast(field.dataType).alias(field.name)

    known = {*PLAYS_SCHEMA.fieldNames(), "timestamp"}
    types = _inferred_types(spark, path, multi_line=False) if infer_schema else {}
    further = [
        F.col(f"`{name}`").try_cast(kind).alias(name) for name, kind in types.items() if name.strip("\ufeff").lower() not in known
    ]
    return text.select(*[value(field) for field in PLAYS_SCHEMA], *further)


def read_songs(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """A song catalog written as headered CSV, one file per task, since a quoted title can hold a line break.

    With ``infer_schema``, columns may come in another order, and further ones are
    kept with the types that Spark infers; those of the catalog stay text.
    """
    if not infer_schema:
        return read_csv(spark, path, TRACKS_SCHEMA)
    types = _inferred_types(spark, path, multi_line=True)
    known = TRACKS_SCHEMA.fieldNames()
    schema = T.StructType([T.StructField(name, T.StringType() if name in known else kind) for name, kind in types.items()])
    return read_csv(spark, path, schema).select(*known, *[F.col(f"`{name}`") for name in types if name not in known])
