"""Live versions of the play analyses, fed by the play log as a stream.

The log arrives as files in a landing folder, in ``ingested_at`` order. Every
query keeps its progress in a checkpoint folder, so a stopped query started
again with the same checkpoint resumes where it stopped and neither loses nor
double counts a play:

* ``ingest_plays`` appends the stream to a Parquet table with the file sink,
  whose commit log makes every micro-batch land exactly once.
* The aggregating queries run in update mode and hand each micro-batch's
  changed rows to ``UpdateLog``, which writes them to a folder named after the
  batch id. A batch re-run after a crash replaces its own folder, so writes are
  idempotent; the final view is the latest row per key over all batches.
* Per-week and per-hour counts carry a watermark on ``played_at``, so Spark
  drops a week's or an hour's state once no counted play can still reach it.

The lateness rules are plain filters. The watermarks run on the earlier of
``played_at`` and ``ingested_at``, which never runs ahead of arrival, so a
play stamped in the future cannot push the watermark past plays that still
count, and no counted play is ever behind it. Counts are kept per event-time
window and per week (or hour) of play time, and the views add up the
windows of each week (or hour).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats.functions.columns import event_time, hour_start, is_night, ratio, week_start
from playstats.operators.catalog import distinct_catalog
from playstats.operators.materialize import materialize
from playstats.operators.ranking import top_n_per_group
from playstats.sources.tables import PLAY_COLUMNS, PLAYS_SCHEMA

WEEK_LATENESS = dt.timedelta(hours=48)
HOUR_ACCEPTANCE = dt.timedelta(hours=2)
ANY_AGE = "36500d"
_BATCH = "batch_id"


def read_play_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1, max_file_age: str = ANY_AGE
) -> DataFrame:
    """The play log as a stream of Parquet files landing in ``landing_dir`` (searched recursively).

    Files modified more than ``max_file_age`` before the newest one seen are
    skipped. By default none is, since files that are moved in keep their old
    time. Spark remembers the files within that age, so set a limit for a
    folder that is cleaned up.
    """
    return (
        spark.readStream.schema(PLAYS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .select(*PLAY_COLUMNS)
    )


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_plays(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Append every streamed play to a Parquet table exactly once; repeated rows stay repeated."""
    writer = stream.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


class UpdateLog:
    """A ``foreachBatch`` sink that writes each micro-batch's updated rows under its batch id."""

    def __init__(self, log_dir: str):
        self.log_dir = log_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.log_dir}/{_BATCH}={batch_id}")


def latest_rows(spark: SparkSession, log_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key over all batches written by ``UpdateLog``."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in (*keys, _BATCH)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(_BATCH)).alias("__row"))
    return newest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def _run_updates(counts: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").foreachBatch(UpdateLog(log_dir))
    return _start(writer, checkpoint_dir, available_now)


# --- night owls -----------------------------------------------------------------


def night_counts(stream: DataFrame) -> DataFrame:
    """Running night and total plays per listener; every row counts, however late."""
    return (
        stream.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_if(is_night(F.col("played_at"))).alias("night_plays"), F.count("*").alias("total_plays"))
    )


def start_night_owls(
    stream: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Keep per-listener night counts current as state; updates go to ``log_dir``."""
    return _run_updates(night_counts(stream), log_dir, checkpoint_dir, available_now)


def night_owls_view(spark: SparkSession, log_dir: str, min_ratio: float = 0.3) -> DataFrame:
    """Listeners whose current night ratio is above ``min_ratio``, highest first."""
    current = latest_rows(spark, log_dir, ["user_id"])
    scored = current.select(
        "user_id",
        F.col("night_plays").cast("long").alias("night_plays"),
        F.col("total_plays").cast("long").alias("total_plays"),
        ratio(F.col("night_plays"), F.col("total_plays")).alias("night_play_ratio"),
    )
    return scored.where(F.col("night_play_ratio") > F.lit(min_ratio)).orderBy(
        F.col("night_play_ratio").desc(), F.col("user_id").asc()
    )


# --- weekly top songs -----------------------------------------------------------


def _arrival_bounded_time() -> Column:
    """Event time for watermarks: the earlier of play and arrival, so it never runs ahead of arrival."""
    return event_time(F.least(F.col("played_at"), F.col("ingested_at")))


def weekly_song_counts(stream: DataFrame, lateness: dt.timedelta = WEEK_LATENESS) -> DataFrame:
    """Plays per (Monday-aligned week of play time, song) of plays that arrived on time.

    A play counts when it has a time and a song and arrived at most
    ``lateness`` after it was played. State is keyed by an event-time week
    too, and the watermark lets Spark drop it once no counted play can reach
    it any more.
    """
    seconds = int(lateness.total_seconds())
    on_time = stream.where(
        F.col("played_at").isNotNull()
        & F.col("song_id").isNotNull()
        & (F.col("ingested_at") <= F.col("played_at") + F.make_interval(secs=F.lit(seconds)))
    )
    timed = on_time.withColumn("event_time", _arrival_bounded_time())
    window = F.window("event_time", "7 days", "7 days", "4 days")
    counts = (
        timed.withWatermark("event_time", f"{seconds} seconds")
        .groupBy(window.alias("w"), week_start(F.col("played_at")).alias("week_start"), "song_id")
        .agg(F.count("*").alias("play_count"))
    )
    return counts.select(F.col("w.start").alias("window_start"), "week_start", "song_id", "play_count")


def start_weekly_top_songs(
    stream: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    return _run_updates(weekly_song_counts(stream), log_dir, checkpoint_dir, available_now)


def weekly_top_songs_view(spark: SparkSession, log_dir: str, tracks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played songs of each week (ties by song id), with the song's genre."""
    latest = latest_rows(spark, log_dir, ["window_start", "week_start", "song_id"])
    counts = latest.groupBy("week_start", "song_id").agg(F.sum("play_count").alias("play_count"))
    best = top_n_per_group(
        counts, ["week_start"], [F.col("play_count").desc(), F.col("song_id").asc()], n, position="position"
    )
    with_genre = best.join(distinct_catalog(tracks, ("genre",)), on="song_id", how="left")
    return with_genre.select(
        "week_start", "song_id", "genre", F.col("play_count").cast("long").alias("play_count"), "position"
    )


# --- hourly genre plays ---------------------------------------------------------


def hourly_genre_counts(
    stream: DataFrame, tracks: DataFrame, acceptance: dt.timedelta = HOUR_ACCEPTANCE
) -> DataFrame:
    """Plays per (clock hour of play time, genre) of plays that arrived within ``acceptance`` of the hour's start.

    The genre comes from a stream-static join with the catalog. State is
    keyed by an event-time hour too, and is dropped once the stream is
    ``acceptance`` past it.
    """
    seconds = int(acceptance.total_seconds())
    timed = stream.where(F.col("played_at").isNotNull()).withColumn("hour_start", hour_start(F.col("played_at")))
    counted = timed.where(F.col("ingested_at") < F.col("hour_start") + F.make_interval(secs=F.lit(seconds)))
    counted = counted.withColumn("event_time", _arrival_bounded_time())
    # The song-to-genre lookup is stored once when the query starts; otherwise
    # every micro-batch would de-duplicate the catalog again for its
    # stream-static join. Catalog changes are picked up on the next start.
    genres = materialize(distinct_catalog(tracks, ("genre",)))
    with_genre = counted.withWatermark("event_time", f"{seconds} seconds").join(genres, on="song_id", how="left")
    counts = with_genre.groupBy(F.window("event_time", "1 hour").alias("w"), "hour_start", "genre").agg(
        F.count("*").alias("play_count")
    )
    return counts.select(F.col("w.start").alias("window_start"), "hour_start", "genre", "play_count")


def start_hourly_genre_plays(
    stream: DataFrame, tracks: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    return _run_updates(hourly_genre_counts(stream, tracks), log_dir, checkpoint_dir, available_now)


def hourly_genre_plays_view(spark: SparkSession, log_dir: str) -> DataFrame:
    latest = latest_rows(spark, log_dir, ["window_start", "hour_start", "genre"])
    counts = latest.groupBy("hour_start", "genre").agg(F.sum("play_count").alias("play_count"))
    return counts.select("hour_start", "genre", F.col("play_count").cast("long").alias("play_count"))

