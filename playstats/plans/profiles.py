"""Per-listener analyses: play counts, genre and mood shares, favourite genres.

Repeated log rows count as separate plays. A play's genre and mood are those of
its catalog song, NULL for unknown songs, with labels used exactly as stored.
Every analysis aggregates the log once (partial aggregation before the shuffle,
so a listener holding a large share of all plays costs one row per map task)
and does any per-listener windowing on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.columns import is_night, ratio, week_start
from playstats.operators.catalog import enrich
from playstats.operators.ranking import keep_top_ties


def attribute_counts(plays: DataFrame, tracks: DataFrame, attribute: str) -> DataFrame:
    """Plays per (user_id, attribute), NULL user and NULL attribute each one value."""
    played = enrich(plays.select("user_id", "song_id"), tracks, (attribute,))
    return played.groupBy("user_id", attribute).agg(F.count("*").alias("play_count"))


def user_genre_counts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Number of plays per listener and genre."""
    return attribute_counts(plays, tracks, "genre").select("user_id", "genre", "play_count")


def user_total_plays(plays: DataFrame) -> DataFrame:
    """Number of plays per listener, NULL listener included; the catalog is not read."""
    return plays.groupBy("user_id").agg(F.count("*").alias("total_plays"))


def unique_listeners(plays: DataFrame) -> DataFrame:
    """Distinct listener ids, exactly as stored; NULL is one row when present."""
    return plays.select("user_id").distinct()


def approx_unique_listeners(plays: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated count of distinct non-NULL listeners (HyperLogLog++, fixed-size state)."""
    return plays.agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("long").alias("listeners"))


def attribute_shares(plays: DataFrame, tracks: DataFrame, attribute: str) -> DataFrame:
    """Each attribute value's fraction of each non-NULL listener's plays."""
    counts = attribute_counts(plays.where(F.col("user_id").isNotNull()), tracks, attribute)
    total = F.sum("play_count").over(Window.partitionBy("user_id"))
    return counts.select(
        "user_id",
        attribute,
        "play_count",
        total.alias("total_plays"),
        ratio(F.col("play_count"), total).alias("proportion"),
    )


def user_genre_shares(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    return attribute_shares(plays, tracks, "genre")


def user_mood_shares(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    return attribute_shares(plays, tracks, "mood")


def favorite_genres(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each listener's most played genre or genres (ties all kept), with the count.

    A NULL listener is one listener and a NULL genre one genre.
    """
    return favorite_genres_from_counts(attribute_counts(plays, tracks, "genre"))


def favorite_genres_from_counts(genre_counts: DataFrame) -> DataFrame:
    """``favorite_genres`` from plays per (user_id, genre) already counted."""
    best = keep_top_ties(genre_counts, ["user_id"], [F.col("play_count").desc()])
    return best.select("user_id", F.col("genre").alias("favorite_genre"), "play_count")


def listening_profile(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per non-NULL listener: totals, night habit, Sad/Happy shares, loyalty.

    One pass over the log: plays are counted per (listener, genre) with the
    mood and night counts carried along, then rolled up per listener, where the
    largest genre count gives the loyalty score.
    """
    played = enrich(
        plays.where(F.col("user_id").isNotNull()).select("user_id", "song_id", "played_at"),
        tracks,
        ("genre", "mood"),
    )
    per_genre = played.groupBy("user_id", "genre").agg(
        F.count("*").alias("n"),
        F.count_if(is_night(F.col("played_at"))).alias("night"),
        F.count_if(F.col("mood") == "Sad").alias("sad"),
        F.count_if(F.col("mood") == "Happy").alias("happy"),
    )
    per_user = per_genre.groupBy("user_id").agg(
        F.sum("n").alias("total_plays"),
        F.sum("night").alias("night_plays"),
        F.sum("sad").alias("sad"),
        F.sum("happy").alias("happy"),
        F.max("n").alias("top"),
    )
    total = F.col("total_plays")
    return per_user.select(
        "user_id",
        total.cast("long").alias("total_plays"),
        F.col("night_plays").cast("long").alias("night_plays"),
        ratio(F.col("night_plays"), total).alias("night_play_ratio"),
        ratio(F.col("sad"), total).alias("sad_share"),
        ratio(F.col("happy"), total).alias("happy_share"),
        ratio(F.col("top"), total).alias("loyalty_score"),
    )


def weekly_listening(plays: DataFrame) -> DataFrame:
    """Per non-NULL listener and Monday-aligned calendar week of play time: plays, seconds, songs.

    Plays without a time belong to no week. ``listened_sec`` adds the
    durations as stored (NULLs skipped), ``distinct_songs`` counts non-NULL
    song ids. One aggregation; the distinct count groups by (listener, week,
    song) first, so a heavy listener is spread over many tasks.
    """
    timed = plays.where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull())
    return timed.groupBy("user_id", week_start(F.col("played_at")).alias("week_start")).agg(
        F.count("*").alias("plays"),
        F.sum("duration_sec").alias("listened_sec"),
        F.countDistinct("song_id").alias("distinct_songs"),
    )


# Oracle SQL (DuckDB, tables as views named plays and tracks) stating what each
# analysis returns, used by the test-suite to check the Spark plans.
USER_GENRE_COUNTS_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks)
SELECT p.user_id, c.genre, count(*)::BIGINT AS play_count
FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
GROUP BY p.user_id, c.genre
"""

USER_TOTAL_PLAYS_SQL = """
SELECT user_id, count(*)::BIGINT AS total_plays FROM plays GROUP BY user_id
"""

UNIQUE_LISTENERS_SQL = """
SELECT DISTINCT user_id FROM plays
"""

USER_GENRE_SHARES_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT p.user_id, c.genre, count(*) AS play_count
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  WHERE p.user_id IS NOT NULL
  GROUP BY p.user_id, c.genre)
SELECT user_id, genre, play_count::BIGINT AS play_count,
       (sum(play_count) OVER (PARTITION BY user_id))::BIGINT AS total_plays,
       play_count::DOUBLE / (sum(play_count) OVER (PARTITION BY user_id))::DOUBLE AS proportion
FROM counts
"""

USER_MOOD_SHARES_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT p.user_id, c.mood, count(*) AS play_count
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  WHERE p.user_id IS NOT NULL
  GROUP BY p.user_id, c.mood)
SELECT user_id, mood, play_count::BIGINT AS play_count,
       (sum(play_count) OVER (PARTITION BY user_id))::BIGINT AS total_plays,
       play_count::DOUBLE / (sum(play_count) OVER (PARTITION BY user_id))::DOUBLE AS proportion
FROM counts
"""

FAVORITE_GENRES_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT p.user_id, c.genre, count(*) AS play_count
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  GROUP BY p.user_id, c.genre)
SELECT user_id, genre AS favorite_genre, play_count::BIGINT AS play_count
FROM counts
QUALIFY play_count = max(play_count) OVER (PARTITION BY user_id)
"""

LISTENING_PROFILE_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
e AS (
  SELECT p.user_id, p.played_at, c.genre, c.mood
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  WHERE p.user_id IS NOT NULL),
g AS (SELECT user_id, genre, count(*) AS n FROM e GROUP BY user_id, genre),
u AS (
  SELECT user_id, count(*) AS total_plays,
         count(*) FILTER (WHERE hour(played_at) < 5) AS night_plays,
         count(*) FILTER (WHERE mood = 'Sad') AS sad,
         count(*) FILTER (WHERE mood = 'Happy') AS happy
  FROM e GROUP BY user_id)
SELECT u.user_id, u.total_plays::BIGINT AS total_plays, u.night_plays::BIGINT AS night_plays,
       u.night_plays::DOUBLE / u.total_plays AS night_play_ratio,
       u.sad::DOUBLE / u.total_plays AS sad_share,
       u.happy::DOUBLE / u.total_plays AS happy_share,
       (SELECT max(n) FROM g WHERE g.user_id = u.user_id)::DOUBLE / u.total_plays AS loyalty_score
FROM u
"""

USER_WEEKLY_LISTENING_SQL = """
SELECT user_id, date_trunc('week', played_at) AS week_start, count(*)::BIGINT AS plays,
       sum(duration_sec)::BIGINT AS listened_sec, count(DISTINCT song_id)::BIGINT AS distinct_songs
FROM plays WHERE user_id IS NOT NULL AND played_at IS NOT NULL
GROUP BY 1, 2
"""
