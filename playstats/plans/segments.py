"""Listener segments: night owls and genre loyalists.

Night habits need no catalog, so those plans never join it. Loyalty works on
the per-(listener, genre) counts, which are small next to the log; its median
is exact and computed with a distributed numbering, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.columns import NIGHT_END_HOUR, NIGHT_START_HOUR, is_night, ratio
from playstats.operators.catalog import enrich
from playstats.operators.materialize import materialize
from playstats.operators.ordinal import lower_quantile
from playstats.operators.ranking import keep_top_ties
from playstats.operators.tiers import when_count_below
from playstats.plans.profiles import attribute_counts


def _score_order():
    return [F.col("loyalty_score").desc(), F.col("user_id").asc_nulls_last(), F.col("favorite_genre").asc_nulls_last()]


def night_play_ratios(
    plays: DataFrame, start_hour: int = NIGHT_START_HOUR, end_hour: int = NIGHT_END_HOUR
) -> DataFrame:
    """Night plays, all plays and their ratio, for listeners with a night play.

    One aggregation: ``count_if`` for the night plays next to ``count`` for all
    plays, so a NULL time counts in the total only.
    """
    counts = (
        plays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(is_night(F.col("played_at"), start_hour, end_hour)).alias("night_plays"),
            F.count("*").alias("total_plays"),
        )
        .where(F.col("night_plays") > 0)
    )
    return counts.select(
        "user_id", "night_plays", "total_plays", ratio(F.col("night_plays"), F.col("total_plays")).alias("night_play_ratio")
    )


def night_owls(
    plays: DataFrame, min_ratio: float = 0.3, start_hour: int = NIGHT_START_HOUR, end_hour: int = NIGHT_END_HOUR
) -> DataFrame:
    """Listeners whose night ratio is strictly above ``min_ratio``, highest first."""
    return night_owls_from_ratios(night_play_ratios(plays, start_hour, end_hour), min_ratio)


def night_owls_from_counts(per_user: DataFrame, min_ratio: float = 0.3) -> DataFrame:
    """``night_owls`` from per-listener ``night_plays`` and ``total_plays`` already counted."""
    ratios = per_user.where(F.col("user_id").isNotNull() & (F.col("night_plays") > 0)).select(
        "user_id",
        F.col("night_plays").cast("long").alias("night_plays"),
        F.col("total_plays").cast("long").alias("total_plays"),
        ratio(F.col("night_plays"), F.col("total_plays")).alias("night_play_ratio"),
    )
    return night_owls_from_ratios(ratios, min_ratio)


def night_owls_from_ratios(ratios: DataFrame, min_ratio: float = 0.3) -> DataFrame:
    return ratios.where(F.col("night_play_ratio") > F.lit(min_ratio)).orderBy(
        F.col("night_play_ratio").desc(), F.col("user_id").asc()
    )


def loyalty_scores(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each non-NULL listener's favourite genre(s) and its share of all their plays.

    Ties are all kept (a NULL genre can be a favourite), so a listener can have
    several rows, all with the same score.
    """
    return loyalty_scores_from_counts(attribute_counts(plays.where(F.col("user_id").isNotNull()), tracks, "genre"))


def loyalty_scores_from_counts(genre_counts: DataFrame) -> DataFrame:
    """``loyalty_scores`` from plays per (user_id, genre) already counted; NULL listeners dropped."""
    counts = genre_counts.where(F.col("user_id").isNotNull())
    with_total = counts.withColumn("total_plays", F.sum("play_count").over(Window.partitionBy("user_id")))
    best = keep_top_ties(with_total, ["user_id"], [F.col("play_count").desc()])
    return best.select(
        "user_id",
        F.col("genre").alias("favorite_genre"),
        ratio(F.col("play_count"), F.col("total_plays")).alias("loyalty_score"),
        F.col("play_count").alias("plays_in_genre"),
        F.col("total_plays").cast("long").alias("total_plays"),
    )


def loyalty_threshold(scores: DataFrame, floor: float = 0.33, factor: float = 1.1) -> DataFrame:
    """One row: the exact lower median of the score rows and ``max(floor, median * factor)``.

    Tied favourite genres count once per row. With no score rows the median is
    NULL and the threshold is the floor.
    """
    median = lower_quantile(scores, "loyalty_score", ["user_id", "favorite_genre"], 0.5)
    return median.select(
        F.col("loyalty_score").alias("median_loyalty"),
        F.greatest(F.lit(float(floor)), F.col("loyalty_score") * F.lit(float(factor))).alias("threshold"),
    )


def loyalty_threshold_approx(
    scores: DataFrame, floor: float = 0.33, factor: float = 1.1, relative_error: float = 0.01
) -> DataFrame:
    """As ``loyalty_threshold`` but with an approximate median (Greenwald-Khanna sketch).

    The sketch has fixed size, so it costs one partial aggregation whatever
    the number of listeners; the median's rank is within
    ``relative_error * n`` of the true median's and it is a value of the data.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    median = scores.agg(F.percentile_approx("loyalty_score", 0.5, accuracy).alias("median_loyalty"))
    return median.select(
        "median_loyalty",
        F.greatest(F.lit(float(floor)), F.col("median_loyalty") * F.lit(float(factor))).alias("threshold"),
    )


def loyal_users(
    plays: DataFrame,
    tracks: DataFrame,
    floor: float = 0.33,
    factor: float = 1.1,
    min_rows: int = 5,
    fallback_n: int = 10,
) -> DataFrame:
    """Score rows at or above the median-derived threshold; the top ``fallback_n`` if too few pass.

    The threshold is a stored one-row result read as a scalar subquery, and
    the fallback test a count subquery, so the decision stays in the plan.
    """
    # The score rows (at most a few per listener) feed the median, the cut,
    # the fallback test and the fallback; materialized once, the log is
    # aggregated a single time.
    return loyal_users_from_scores(materialize(loyalty_scores(plays, tracks)), floor, factor, min_rows, fallback_n)


def loyal_users_from_scores(
    scores: DataFrame, floor: float = 0.33, factor: float = 1.1, min_rows: int = 5, fallback_n: int = 10
) -> DataFrame:
    """``loyal_users`` from score rows already computed (and best stored: they are read several times)."""
    # One stored row, read by the cut and by the fallback test.
    threshold = materialize(loyalty_threshold(scores, floor, factor)).select("threshold").scalar()
    passing = scores.where(F.col("loyalty_score") >= threshold)
    top = scores.orderBy(*_score_order()).limit(fallback_n)
    return when_count_below(passing, min_rows, top)


def strict_loyalists(plays: DataFrame, tracks: DataFrame, cut: float = 0.8) -> DataFrame:
    """Score rows whose favourite genre holds at least ``cut`` of the plays; no fallback."""
    return loyalty_scores(plays, tracks).where(F.col("loyalty_score") >= F.lit(float(cut)))


def night_owl_favorite_genres(
    plays: DataFrame, tracks: DataFrame, min_ratio: float = 0.3
) -> DataFrame:
    """Favourite genres (ties kept, NULL genre included) of the night owls, with their ratio.

    One pass: plays are counted per (listener, genre) with night plays carried
    along; per-listener windows then give the total, the night ratio and the
    favourite genres.
    """
    played = enrich(
        plays.where(F.col("user_id").isNotNull()).select("user_id", "song_id", "played_at"), tracks, ("genre",)
    )
    counts = played.groupBy("user_id", "genre").agg(
        F.count("*").alias("play_count"), F.count_if(is_night(F.col("played_at"))).alias("night")
    )
    per_user = Window.partitionBy("user_id")
    with_ratio = counts.withColumn(
        "night_play_ratio", ratio(F.sum("night").over(per_user), F.sum("play_count").over(per_user))
    )
    owls = with_ratio.where(F.col("night_play_ratio") > F.lit(min_ratio))
    best = keep_top_ties(owls, ["user_id"], [F.col("play_count").desc()])
    return best.select("user_id", F.col("genre").alias("favorite_genre"), "play_count", "night_play_ratio")


NIGHT_PLAY_RATIOS_SQL = """
SELECT user_id, night_plays, total_plays, night_plays::DOUBLE / total_plays AS night_play_ratio
FROM (SELECT user_id, (count(*) FILTER (WHERE hour(played_at) < 5))::BIGINT AS night_plays,
             count(*)::BIGINT AS total_plays
      FROM plays WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE night_plays > 0
"""

NIGHT_OWL_USERS_SQL = """
SELECT user_id, night_plays, total_plays, night_plays::DOUBLE / total_plays AS night_play_ratio
FROM (SELECT user_id, (count(*) FILTER (WHERE hour(played_at) < 5))::BIGINT AS night_plays,
             count(*)::BIGINT AS total_plays
      FROM plays WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE night_plays::DOUBLE / total_plays > 0.3
ORDER BY night_play_ratio DESC, user_id
"""

LOYALTY_SCORES_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
counts AS (
  SELECT p.user_id, c.genre, count(*) AS n
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  WHERE p.user_id IS NOT NULL
  GROUP BY p.user_id, c.genre),
scored AS (
  SELECT user_id, genre, n, sum(n) OVER (PARTITION BY user_id) AS total,
         max(n) OVER (PARTITION BY user_id) AS top
  FROM counts)
SELECT user_id, genre AS favorite_genre, n::DOUBLE / total AS loyalty_score,
       n::BIGINT AS plays_in_genre, total::BIGINT AS total_plays
FROM scored WHERE n = top
"""

LOYALTY_THRESHOLD_SQL = f"""
WITH scores AS ({LOYALTY_SCORES_SQL}),
m AS (SELECT quantile_disc(loyalty_score, 0.5) AS median_loyalty FROM scores)
SELECT median_loyalty, greatest(0.33::DOUBLE, median_loyalty * 1.1::DOUBLE) AS threshold FROM m
"""

GENRE_LOYALTY_SCORES_SQL = f"""
WITH scores AS ({LOYALTY_SCORES_SQL}),
t AS ({LOYALTY_THRESHOLD_SQL}),
passing AS (SELECT s.* FROM scores s, t WHERE s.loyalty_score >= t.threshold),
top AS (SELECT * FROM scores ORDER BY loyalty_score DESC, user_id ASC NULLS LAST,
        favorite_genre ASC NULLS LAST LIMIT 10)
SELECT * FROM passing WHERE (SELECT count(*) FROM passing) >= 5
UNION ALL
SELECT * FROM top WHERE (SELECT count(*) FROM passing) < 5
"""

STRICT_GENRE_LOYALISTS_SQL = f"""
SELECT * FROM ({LOYALTY_SCORES_SQL}) WHERE loyalty_score >= 0.8
"""

NIGHT_OWL_FAVORITE_GENRES_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
owls AS (
  SELECT user_id, (count(*) FILTER (WHERE hour(played_at) < 5))::DOUBLE / count(*) AS night_play_ratio
  FROM plays WHERE user_id IS NOT NULL GROUP BY user_id
  HAVING (count(*) FILTER (WHERE hour(played_at) < 5))::DOUBLE / count(*) > 0.3),
counts AS (
  SELECT p.user_id, c.genre, count(*)::BIGINT AS play_count
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  WHERE p.user_id IN (SELECT user_id FROM owls)
  GROUP BY p.user_id, c.genre)
SELECT k.user_id, k.genre AS favorite_genre, k.play_count, o.night_play_ratio
FROM counts k JOIN owls o ON k.user_id = o.user_id
QUALIFY k.play_count = max(k.play_count) OVER (PARTITION BY k.user_id)
"""
