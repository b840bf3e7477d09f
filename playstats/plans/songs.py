"""Per-song analyses: listen time, the week's charts, catalog selections.

Plays are aggregated per song before the catalog is joined, so the join sees
one row per played song rather than one per play. Period filters are plain
ranges on the raw timestamp and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.columns import in_period
from playstats.operators.catalog import attach_song_details, catalog_songs, distinct_catalog, enrich
from playstats.operators.ranking import top_n, top_n_per_group
from playstats.sources.tables import PLAY_COLUMNS

# The date the "this week" charts end on.
CHART_DATE = dt.date(2025, 4, 1)


def _by_plays():
    return [F.col("play_count").desc(), F.col("song_id").asc_nulls_last()]


def avg_listen_time(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Mean seconds listened and plays per played song, most played first.

    The mean skips NULL durations while ``play_count`` counts every row; NULL
    song ids form one group. Title and artist come from the catalog.
    """
    stats = plays.groupBy("song_id").agg(
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.count("*").alias("play_count"),
    )
    with_details = attach_song_details(stats, tracks, ("title", "artist"))
    return with_details.select("song_id", "avg_duration_sec", "play_count", "title", "artist").orderBy(*_by_plays())


def recent_plays(plays: DataFrame, as_of: dt.date = CHART_DATE, days: int = 7, bounded: bool = False) -> DataFrame:
    """Plays dated ``as_of - (days - 1)`` or later (and not after ``as_of`` when bounded)."""
    return plays.where(in_period(F.col("played_at"), as_of, days, bounded)).select(*PLAY_COLUMNS)


def top_songs(
    plays: DataFrame,
    tracks: DataFrame,
    as_of: dt.date = CHART_DATE,
    days: int = 7,
    n: int = 10,
    bounded: bool = False,
) -> DataFrame:
    """The ``n`` most played songs of the period, ties by song id (NULL last).

    Counting is a partial aggregation; the top ``n`` is a TakeOrderedAndProject,
    and only those ``n`` ids are looked up in the catalog.
    """
    counts = recent_plays(plays, as_of, days, bounded).groupBy("song_id").agg(F.count("*").alias("play_count"))
    best = top_n(counts, _by_plays(), n)
    with_details = attach_song_details(best, tracks, ("title", "artist", "genre"), bounded=True)
    return with_details.select("song_id", "title", "artist", "genre", "play_count").orderBy(*_by_plays())


def weekly_top_songs_per_genre(
    plays: DataFrame, tracks: DataFrame, as_of: dt.date = CHART_DATE, days: int = 7, n: int = 10
) -> DataFrame:
    """For each catalog genre, the ``n`` songs with most plays in the period.

    Plays of unknown songs or with a NULL genre are left out. Plays are counted
    per song first; the per-genre top ``n`` uses a row-number limit, which Spark
    applies inside each map task before the shuffle.
    """
    counts = (
        recent_plays(plays, as_of, days)
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("*").alias("play_count"))
    )
    songs = counts.join(distinct_catalog(tracks, ("title", "artist", "genre")), on="song_id", how="inner")
    songs = songs.where(F.col("genre").isNotNull())
    best = top_n_per_group(
        songs, ["genre"], [F.col("play_count").desc(), F.col("song_id").asc()], n, position="position"
    )
    return best.select("genre", "song_id", "title", "artist", "play_count", "position")


def song_weekly_report(plays: DataFrame, tracks: DataFrame, as_of: dt.date = CHART_DATE, days: int = 7) -> DataFrame:
    """Per played song: all plays, mean listen time, listeners, plays in the period, details."""
    stats = (
        plays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count("*").alias("total_plays"),
            F.avg("duration_sec").alias("avg_duration_sec"),
            F.countDistinct("user_id").alias("listeners"),
            F.count_if(in_period(F.col("played_at"), as_of, days, bounded=False)).alias("week_plays"),
        )
    )
    with_details = attach_song_details(stats, tracks, ("title", "artist", "genre", "mood"))
    return with_details.select(
        "song_id", "total_plays", "avg_duration_sec", "listeners", "week_plays", "title", "artist", "genre", "mood"
    )


def songs_by_mood(tracks: DataFrame, mood: str = "Happy") -> DataFrame:
    """Catalog songs whose mood equals ``mood`` exactly (case and spaces matter)."""
    return catalog_songs(tracks.where(F.col("mood") == mood))


def catalog_mood_counts(tracks: DataFrame, moods: Sequence[str] = ("Happy", "Sad")) -> DataFrame:
    """Distinct catalog songs per requested mood; 0 for a mood no song has."""
    spark = tracks.sparkSession
    wanted = spark.createDataFrame([(m,) for m in moods], "mood string")
    counts = (
        tracks.where(F.col("mood").isin(list(moods)))
        .groupBy("mood")
        .agg(F.countDistinct("song_id").alias("song_count"))
    )
    # At most one count per requested mood, so broadcasting the counts is safe.
    joined = wanted.join(F.broadcast(counts), on="mood", how="left")
    return joined.select("mood", F.coalesce(F.col("song_count"), F.lit(0)).cast("long").alias("song_count"))


def genre_mood_play_matrix(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (genre, mood) of the log, NULL one value each."""
    played = enrich(plays.select("user_id", "song_id"), tracks, ("genre", "mood"))
    return played.groupBy("genre", "mood").agg(
        F.count("*").alias("play_count"), F.countDistinct("user_id").alias("listeners")
    )


ENRICH_LOGS_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks)
SELECT p.user_id, p.song_id, p.played_at, p.duration_sec, p.ingested_at,
       c.title, c.artist, c.genre, c.mood
FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
"""

AVG_LISTEN_TIME_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks)
SELECT s.song_id, s.avg_duration_sec, s.play_count, c.title, c.artist
FROM (SELECT song_id, avg(duration_sec)::DOUBLE AS avg_duration_sec, count(*)::BIGINT AS play_count
      FROM plays GROUP BY song_id) s
LEFT JOIN catalog c ON s.song_id = c.song_id
ORDER BY s.play_count DESC, s.song_id ASC NULLS LAST
"""

RECENT_PLAYS_SQL = """
SELECT * FROM plays WHERE played_at >= TIMESTAMP '2025-03-26 00:00:00'
"""

RECENT_PLAYS_BOUNDED_SQL = """
SELECT * FROM plays
WHERE played_at >= TIMESTAMP '2025-03-26 00:00:00' AND played_at < TIMESTAMP '2025-04-02 00:00:00'
"""

TOP_SONGS_THIS_WEEK_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT song_id, count(*)::BIGINT AS play_count FROM plays
  WHERE played_at >= TIMESTAMP '2025-03-26 00:00:00'
  GROUP BY song_id
  ORDER BY play_count DESC, song_id ASC NULLS LAST LIMIT 10)
SELECT t.song_id, c.title, c.artist, c.genre, t.play_count
FROM counts t LEFT JOIN catalog c ON t.song_id = c.song_id
ORDER BY t.play_count DESC, t.song_id ASC NULLS LAST
"""

TOP_SONGS_BOUNDED_WEEK_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT song_id, count(*)::BIGINT AS play_count FROM plays
  WHERE played_at >= TIMESTAMP '2025-03-26 00:00:00' AND played_at < TIMESTAMP '2025-04-02 00:00:00'
  GROUP BY song_id
  ORDER BY play_count DESC, song_id ASC NULLS LAST LIMIT 10)
SELECT t.song_id, c.title, c.artist, c.genre, t.play_count
FROM counts t LEFT JOIN catalog c ON t.song_id = c.song_id
ORDER BY t.play_count DESC, t.song_id ASC NULLS LAST
"""

WEEKLY_TOP_SONGS_PER_GENRE_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT c.genre, p.song_id, c.title, c.artist, count(*)::BIGINT AS play_count
  FROM plays p JOIN catalog c ON p.song_id = c.song_id
  WHERE p.played_at >= TIMESTAMP '2025-03-26 00:00:00' AND c.genre IS NOT NULL
  GROUP BY c.genre, p.song_id, c.title, c.artist)
SELECT genre, song_id, title, artist, play_count,
       (row_number() OVER (PARTITION BY genre ORDER BY play_count DESC, song_id))::INTEGER AS position
FROM counts
QUALIFY position <= 10
"""

SONG_WEEKLY_REPORT_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
s AS (
  SELECT song_id, count(*)::BIGINT AS total_plays, avg(duration_sec)::DOUBLE AS avg_duration_sec,
         count(DISTINCT user_id)::BIGINT AS listeners,
         (count(*) FILTER (WHERE played_at >= TIMESTAMP '2025-03-26 00:00:00'))::BIGINT AS week_plays
  FROM plays WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT s.*, c.title, c.artist, c.genre, c.mood
FROM s LEFT JOIN catalog c ON s.song_id = c.song_id
"""

SONGS_BY_MOOD_SQL = """
SELECT DISTINCT * FROM tracks WHERE mood = 'Happy'
"""

CATALOG_MOOD_COUNTS_SQL = """
SELECT m.mood, (SELECT count(DISTINCT song_id) FROM tracks t WHERE t.mood = m.mood)::BIGINT AS song_count
FROM (VALUES ('Happy'), ('Sad')) m(mood)
"""

GENRE_MOOD_PLAY_MATRIX_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks)
SELECT c.genre, c.mood, count(*)::BIGINT AS play_count, count(DISTINCT p.user_id)::BIGINT AS listeners
FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
GROUP BY c.genre, c.mood
"""
