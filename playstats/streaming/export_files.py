"""Incremental ingest of exported listening-log CSV files as they land.

A file stream over a landing folder picks up each new file once; the file
source's checkpoint records which files every micro-batch took, so a restart
skips files already processed and re-runs only an unfinished batch. Each file
is read whole (``wholetext``), which keeps its header with its lines; a file
is bounded by what one export holds, so no file is ever split across tasks.

Within a micro-batch the lines are parsed by exactly the batch rules
(``sources.exports``). Accepted rows and rejected lines are written under the
batch id, replacing that batch's earlier attempt, so every file lands exactly
once however often the job stops. Files should be moved into the landing
folder complete (written elsewhere, then renamed in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats.session import default_parallelism
from playstats.sources.exports import LOG_ROW_COLUMNS, accepted, classify_listening_logs, rejected
from playstats.streaming.plays import ANY_AGE

ANY_FILE = ""  # the stream has chosen its files by name already
FILES_PER_TASK = 4
_BATCH = "batch_id"


def read_export_files(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "listening_logs_*.csv",
    files_per_batch: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """A stream of (file_name, content): one row per landed file, ``file_name`` relative to the landing folder.

    A micro-batch takes at most ``files_per_batch`` files. By default these are a few for each
    task that can run at once, so that a backlog keeps the whole cluster busy and needs few batches.
    ``max_file_age`` is that of ``read_play_stream``: by default no file is too old.
    A file whose name cannot be told from its path fails the query instead of being lost.
    """
    root = landing_dir.split(":", 1)[1] if landing_dir.startswith("file:") else landing_dir
    root = root.rstrip("/")
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch or FILES_PER_TASK * default_parallelism(spark))
        .option("maxFileAge", max_file_age)
        .load(landing_dir)
    )
    # Paths are percent-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.regexp_extract(path, "^.*?\\Q" + root + "\\E/(.*)$", 1)
    name = F.when(relative != "", relative).otherwise(F.raise_error(F.concat(F.lit("not below the landing folder: "), path)))
    return files.select(name.alias("file_name"), F.col("value").alias("content"))


def file_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) for each line of each file; a final newline ends the last line."""
    parts = files.select("file_name", F.split(F.col("content"), "\n", -1).alias("parts"))
    lines = parts.select("file_name", F.size("parts").alias("n"), F.posexplode("parts").alias("pos", "line"))
    trailing = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


class ExportBatchWriter:
    """``foreachBatch`` sink: parse one micro-batch of files and write rows and rejects under its id."""

    def __init__(self, rows_dir: str, rejected_dir: str):
        self.rows_dir = rows_dir.rstrip("/")
        self.rejected_dir = rejected_dir.rstrip("/")

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        classified = classify_listening_logs(file_lines(files), ANY_FILE).persist()
        try:
            accepted(classified, LOG_ROW_COLUMNS).write.mode("overwrite").parquet(
                f"{self.rows_dir}/{_BATCH}={batch_id}"
            )
            rejected(classified).write.mode("overwrite").parquet(f"{self.rejected_dir}/{_BATCH}={batch_id}")
        finally:
            classified.unpersist()


def start_log_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    rows_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting listening-log files from ``landing_dir``."""
    stream = read_export_files(spark, landing_dir, files_per_batch=files_per_batch)
    writer = stream.writeStream.foreachBatch(ExportBatchWriter(rows_dir, rejected_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    """The table of ingested plays written so far."""
    return spark.read.parquet(rows_dir).select(*LOG_ROW_COLUMNS)


def rejected_rows(spark: SparkSession, rejected_dir: str) -> DataFrame:
    return spark.read.parquet(rejected_dir).drop(_BATCH)
