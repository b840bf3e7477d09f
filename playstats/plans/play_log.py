"""One row per real play: cleaning the log, and joining it with partners' exports.

* ``classify_plays`` repairs song ids and says which rows are unusable, and why;
* ``merge_deliveries`` makes one row of all deliveries of a play;
* ``unified_plays`` and ``play_overlap`` compare the log with the exports by
  ``play_id``, the key that newer clients give every play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions.columns import ntz

RESET_CLOCK = "1970-01-01 00:00:00"
_PLAY = ("user_id", "song_id", "played_at", "duration_sec")


def repaired_song_id(song_id: Column) -> Column:
    """Without edge spaces and in lower case (A-Z only); NULL when nothing is left."""
    lower = F.translate(F.trim(song_id), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.nullif(lower, F.lit(""))


def classify_plays(plays: DataFrame) -> DataFrame:
    """Every row as stored, with its ``repaired_id`` and the ``reason`` it is unusable (NULL if usable)."""
    return plays.withColumn("repaired_id", repaired_song_id(F.col("song_id"))).withColumn(
        "reason",
        F.when(F.col("user_id").isNull(), "no listener")
        .when(F.col("repaired_id").isNull(), "no song")
        .when(F.col("played_at").isNull(), "no time")
        .when(F.col("duration_sec") < 0, "negative duration")
        .when(F.col("played_at") == ntz(RESET_CLOCK), "reset clock"),
    )


def merge_deliveries(classified: DataFrame) -> DataFrame:
    """One row per usable play, with its first arrival and the number of its deliveries."""
    usable = classified.where(F.col("reason").isNull()).withColumn("song_id", F.col("repaired_id"))
    return usable.groupBy(*_PLAY).agg(
        F.min("ingested_at").alias("first_ingested_at"), F.count("*").alias("deliveries")
    )


def _records(keyed_plays: DataFrame, keyed_exports: DataFrame) -> DataFrame:
    """Per ``play_id``: its values in the log (``log_*``) and the exports (``export_*``), and its rows in each.

    Rows of one table that share a ``play_id`` are identical, so the maximum is
    their value. Both tables go through one shuffle.
    """
    rows = keyed_plays.select("play_id", *_PLAY, F.lit(True).alias("log")).unionByName(
        keyed_exports.select("play_id", *_PLAY, F.lit(False).alias("log"))
    )
    sides = {"log": F.col("log"), "export": ~F.col("log")}
    return rows.groupBy("play_id").agg(
        *[F.max(F.when(here, F.col(c))).alias(f"{side}_{c}") for side, here in sides.items() for c in _PLAY],
        *[F.count_if(here).alias(f"{side}_rows") for side, here in sides.items()],
    )


def unified_plays(keyed_plays: DataFrame, keyed_exports: DataFrame) -> DataFrame:
    """Each play of either table once; the log's values win, the export fills what is NULL there."""
    return _records(keyed_plays, keyed_exports).select(
        "play_id",
        *[F.coalesce(f"log_{c}", f"export_{c}").alias(c) for c in _PLAY],
        (F.col("log_rows") > 0).alias("in_log"),
        (F.col("export_rows") > 0).alias("in_export"),
    )


def play_overlap(keyed_plays: DataFrame, keyed_exports: DataFrame) -> DataFrame:
    """Plays found in both tables, and whether both records say the same (NULL equals only NULL)."""
    agree = F.lit(True)
    for c in _PLAY:
        agree = agree & F.col(f"log_{c}").eqNullSafe(F.col(f"export_{c}"))
    both = _records(keyed_plays, keyed_exports).where((F.col("log_rows") > 0) & (F.col("export_rows") > 0))
    return both.select(
        "play_id", *[F.col(f"log_{c}").alias(c) for c in _PLAY[:3]], "log_rows", "export_rows", agree.alias("agree")
    )


CLEAN_PLAY_LOG_SQL = """
SELECT user_id, lower(trim(song_id, ' ')) AS song_id, played_at, duration_sec,
       min(ingested_at) AS first_ingested_at, count(*) AS deliveries
FROM plays
WHERE user_id IS NOT NULL AND trim(song_id, ' ') <> '' AND played_at <> TIMESTAMP '1970-01-01 00:00:00'
  AND (duration_sec IS NULL OR duration_sec >= 0)
GROUP BY ALL
"""

UNIFIED_PLAY_LOG_SQL = """
SELECT play_id, coalesce(l.user_id, e.user_id) AS user_id, coalesce(l.song_id, e.song_id) AS song_id,
       coalesce(l.played_at, e.played_at) AS played_at, coalesce(l.duration_sec, e.duration_sec) AS duration_sec,
       l.here IS NOT NULL AS in_log, e.here IS NOT NULL AS in_export
FROM (SELECT DISTINCT *, true AS here FROM keyed_plays) l
FULL JOIN (SELECT DISTINCT *, true AS here FROM keyed_exports) e USING (play_id)
"""

PARTNER_PLAY_OVERLAP_SQL = """
WITH l AS (SELECT *, count(*) AS log_rows FROM keyed_plays GROUP BY ALL),
e AS (SELECT *, count(*) AS export_rows FROM keyed_exports GROUP BY ALL)
SELECT play_id, l.user_id, l.song_id, l.played_at, log_rows, export_rows,
       l.user_id IS NOT DISTINCT FROM e.user_id AND l.song_id IS NOT DISTINCT FROM e.song_id
       AND l.played_at IS NOT DISTINCT FROM e.played_at
       AND l.duration_sec IS NOT DISTINCT FROM e.duration_sec AS agree
FROM l JOIN e USING (play_id)
"""
