"""Pairing log and export records of the same play when they share no key.

Records fit when they name the same listener, start less than a minute apart and
agree about the song and, nearly, the duration. Fitting pairs are taken in order,
closest in time first, and a record is used once. That order need not be followed
one pair at a time: a pair that comes first among all pairs of both its records
is taken whatever happens elsewhere, so each round takes all such pairs at once
and drops the others of their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.columns import event_time, ratio
from playstats.operators.materialize import materialize

SECONDS = 60
DURATION_SECONDS = 3


def _records(rows: DataFrame, side: str) -> DataFrame:
    """One row per ``play_id`` with a listener and a time."""
    song = F.translate(F.trim("song_id"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    known = rows.where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull())
    return known.dropDuplicates(["play_id"]).select(
        "user_id", F.col("play_id").alias(f"{side}_play_id"), song.alias(f"{side}_song"),
        F.unix_micros(event_time(F.col("played_at"))).alias(f"{side}_time"), F.col("duration_sec").alias(f"{side}_duration"),
    )


def fitting_pairs(plays: DataFrame, exports: DataFrame, seconds: int = SECONDS, duration_seconds: int = DURATION_SECONDS) -> DataFrame:
    """``log_play_id, export_play_id, apart`` of all records that fit; ``apart`` is in microseconds.

    Records meet by listener and stretch of time, so one busy account is spread
    over many keys, and by song where both have one.
    """
    width = seconds * 1_000_000
    log = _records(plays, "log").withColumn("stretch", F.floor(F.col("log_time") / width))
    export = _records(exports, "export").withColumn(
        "stretch", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: F.floor(F.col("export_time") / width) + k))
    )
    both = log.where("log_song is not null").join(
        export.where("export_song is not null"),
        (log["user_id"] == export["user_id"]) & (log["stretch"] == export["stretch"]) & (F.col("log_song") == F.col("export_song")),
    )
    keys = ["user_id", "stretch"]
    log_unknown = log.where("log_song is null").join(export, keys)
    export_unknown = log.where("log_song is not null").join(export.where("export_song is null"), keys)
    columns = ["log_play_id", "export_play_id", "log_time", "export_time", "log_duration", "export_duration"]
    apart = F.abs(F.col("log_time") - F.col("export_time"))
    same_duration = F.abs(F.col("log_duration") - F.col("export_duration")) <= duration_seconds
    return (
        both.select(*columns).unionByName(log_unknown.select(*columns)).unionByName(export_unknown.select(*columns))
        .where((apart < width) & F.coalesce(same_duration, F.lit(True)))
        .select("log_play_id", "export_play_id", apart.alias("apart"))
    )


def match_plays(plays: DataFrame, exports: DataFrame) -> DataFrame:
    """``log_play_id, export_play_id`` of records taken for the same play, each record at most once."""
    order = F.struct("apart", "log_play_id", "export_play_id")
    left = materialize(fitting_pairs(plays, exports))
    taken = []
    while not left.isEmpty():
        first_of_log = left.groupBy("log_play_id").agg(F.min(order).alias("first_of_log"))
        first_of_export = left.groupBy("export_play_id").agg(F.min(order).alias("first_of_export"))
        first = F.col("first_of_log") == F.col("first_of_export")
        now = materialize(
            left.join(first_of_log, "log_play_id").join(first_of_export, "export_play_id")
            .where(first & (order == F.col("first_of_log"))).select("log_play_id", "export_play_id")
        )
        taken.append(now)
        left = materialize(
            left.join(now.select("log_play_id"), "log_play_id", "left_anti")
            .join(now.select("export_play_id"), "export_play_id", "left_anti")
        )
    pairs = left.select("log_play_id", "export_play_id")
    for now in taken:
        pairs = pairs.unionByName(now)
    return pairs


def match_quality(pairs: DataFrame, plays: DataFrame, exports: DataFrame) -> DataFrame:
    """One row: how many pairs are right by ``play_id``, and how many plays of both tables are paired rightly."""
    right = F.count_if(F.col("log_play_id") == F.col("export_play_id"))
    found = pairs.agg(F.count("*").alias("pairs"), right.alias("right_pairs"))
    in_both = plays.select("play_id").distinct().join(exports.select("play_id"), "play_id", "left_semi").agg(F.count("*")).scalar()
    return found.withColumn("plays_in_both", in_both).select(
        "pairs", "right_pairs", "plays_in_both",
        ratio(F.col("right_pairs"), F.col("pairs")).alias("precision"),
        ratio(F.col("right_pairs"), F.col("plays_in_both")).alias("recall"),
    )
