"""Data-quality reports on the play log and the catalog.

They make the log's and catalog's defects visible before the analyses rely on
them: repeated catalog records, plays of unknown songs, missing values, late
rows and labels outside the two vocabularies. Each report aggregates first and
joins only aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.labels import GENRES, MOODS
from playstats.operators.catalog import not_in_catalog
from playstats.sources.tables import PLAY_COLUMNS, TRACK_COLUMNS


def catalog_duplicate_ids(tracks: DataFrame) -> DataFrame:
    """Song ids held by more than one catalog record, with how many differ.

    Records are first grouped by all five columns (NULL equal to NULL), so
    ``versions`` is the number of distinct records and ``records`` the sum of
    their counts; no distinct aggregate is needed.
    """
    versions = tracks.groupBy(*TRACK_COLUMNS).agg(F.count("*").alias("n"))
    per_id = versions.groupBy("song_id").agg(
        F.sum("n").cast("long").alias("records"), F.count("*").alias("versions")
    )
    return per_id.where(F.col("records") > 1).select("song_id", "records", "versions")


def unmatched_song_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Non-NULL song ids of the log that match no catalog id exactly, with their plays.

    Plays are aggregated per song first; only the per-song rows meet the
    catalog ids.
    """
    per_song = (
        plays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.min("played_at").alias("first_played"),
            F.max("played_at").alias("last_played"),
        )
    )
    return not_in_catalog(per_song, tracks).select("song_id", "plays", "listeners", "first_played", "last_played")


def play_quality_report(plays: DataFrame, tracks: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """One row of log health counts.

    The log is grouped once by all five columns (NULL equal to NULL). Every
    count follows from the groups and their sizes: the number of groups is
    the number of distinct rows, the sizes add up to all rows, and the NULL
    and late counts add the sizes of the groups that qualify. Plays of unknown
    songs roll the same groups up per song and anti-join them with the catalog
    ids, inside a scalar subquery that reuses the grouping's shuffle.
    """
    groups = plays.groupBy(*PLAY_COLUMNS).agg(F.count("*").alias("n"))
    late = F.col("ingested_at") > F.col("played_at") + F.make_interval(hours=F.lit(late_after_hours))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    # The NULL-id test sits inside the sum, not in a filter, so the optimizer
    # cannot push it below the grouping and both uses share one shuffle.
    per_song = groups.groupBy("song_id").agg(F.sum("n").alias("n"))
    known = tracks.select("song_id").distinct().withColumn("known", F.lit(True))
    unknown = (
        per_song.join(known, on="song_id", how="left")
        .agg(rows_where(F.col("song_id").isNotNull() & F.col("known").isNull()))
        .scalar()
    )
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        rows_where(F.col("user_id").isNull()).alias("null_user_id"),
        rows_where(F.col("song_id").isNull()).alias("null_song_id"),
        rows_where(F.col("played_at").isNull()).alias("null_played_at"),
        rows_where(F.col("duration_sec").isNull()).alias("null_duration_sec"),
        unknown.alias("unknown_song"),
        rows_where(late).alias("late_rows"),
    )


def nonstandard_catalog_labels(tracks: DataFrame) -> DataFrame:
    """Genre and mood values outside the label vocabularies, with the songs holding them."""
    pairs = tracks.select(
        "song_id",
        F.explode(
            F.array(
                F.struct(F.lit("genre").alias("field"), F.col("genre").alias("value")),
                F.struct(F.lit("mood").alias("field"), F.col("mood").alias("value")),
            )
        ).alias("p"),
    ).select("song_id", "p.field", "p.value")
    known = (
        ((F.col("field") == "genre") & F.col("value").isin(list(GENRES)))
        | ((F.col("field") == "mood") & F.col("value").isin(list(MOODS)))
    )
    odd = pairs.where(F.col("value").isNotNull() & ~known)
    return odd.groupBy("field", "value").agg(F.countDistinct("song_id").alias("songs"))


CATALOG_DUPLICATE_IDS_SQL = """
SELECT song_id, count(*)::BIGINT AS records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tracks u WHERE u.song_id = t.song_id))::BIGINT AS versions
FROM tracks t GROUP BY song_id HAVING count(*) > 1
"""

UNMATCHED_SONG_PLAYS_SQL = """
SELECT song_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners,
       min(played_at) AS first_played, max(played_at) AS last_played
FROM plays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM tracks)
GROUP BY song_id
"""

PLAY_QUALITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM plays))::BIGINT AS distinct_rows,
       (count(*) FILTER (WHERE user_id IS NULL))::BIGINT AS null_user_id,
       (count(*) FILTER (WHERE song_id IS NULL))::BIGINT AS null_song_id,
       (count(*) FILTER (WHERE played_at IS NULL))::BIGINT AS null_played_at,
       (count(*) FILTER (WHERE duration_sec IS NULL))::BIGINT AS null_duration_sec,
       (count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM tracks)))::BIGINT
         AS unknown_song,
       (count(*) FILTER (WHERE ingested_at > played_at + INTERVAL 1 HOUR))::BIGINT AS late_rows
FROM plays
"""

NONSTANDARD_CATALOG_LABELS_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
pairs AS (
  SELECT 'genre' AS field, genre AS value, song_id FROM catalog
  WHERE genre IS NOT NULL AND genre NOT IN
    ('Pop', 'Rock', 'Jazz', 'Hip Hop', 'Classical', 'Electronic', 'Country', 'R&B', 'Indie', 'Metal')
  UNION ALL
  SELECT 'mood', mood, song_id FROM catalog
  WHERE mood IS NOT NULL AND mood NOT IN
    ('Happy', 'Sad', 'Energetic', 'Chill', 'Melancholic', 'Romantic', 'Angry', 'Peaceful'))
SELECT field, value, count(DISTINCT song_id)::BIGINT AS songs FROM pairs GROUP BY field, value
"""
