"""Mood-based recommendations: unheard Happy songs for listeners who play many Sad ones.

There is no per-user driver loop; every step is a set-based Spark job:

* the cohort and the song pool each take the first non-empty of their
  fallback tiers (``operators.tiers``);
* pool and catalog are numbered 1..n in id order with a distributed numbering
  (``operators.ordinal``);
* a listener's first ``k`` unheard songs lie among positions ``1..k`` or
  ``p+1..p+k`` for some heard position ``p``: in a run of unheard positions that
  ends at one of the first ``k`` unheard songs, the run starts right after a
  heard song or at position 1, and it is at most ``k`` long. So the candidates
  are generated from the heard positions (work linear in the history), heard
  ones are removed with an anti-join, and a per-listener ``dense_rank <= k``
  keeps the first ``k``. Nothing is collected per listener, there is no cross
  join, and a listener with an enormous history is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.operators.catalog import catalog_songs, enrich
from playstats.operators.materialize import materialize
from playstats.operators.ordinal import with_ordinal
from playstats.operators.ranking import top_n
from playstats.operators.tiers import first_nonempty
from playstats.plans.songs import songs_by_mood


def mood_shares_for(plays: DataFrame, tracks: DataFrame, mood: str) -> DataFrame:
    """Per non-NULL listener: plays of ``mood``, all plays and the share."""
    played = enrich(plays.where(F.col("user_id").isNotNull()).select("user_id", "song_id"), tracks, ("mood",))
    counts = played.groupBy("user_id").agg(
        F.count_if(F.col("mood") == mood).alias("mood_plays"), F.count("*").alias("total_plays")
    )
    return counts.withColumn("share", F.col("mood_plays").cast("double") / F.col("total_plays").cast("double"))


def mood_listeners(
    plays: DataFrame, tracks: DataFrame, mood: str = "Sad", min_share: float = 0.3, fallback_n: int = 3
) -> DataFrame:
    """Listeners whose share of ``mood`` plays is above ``min_share``, with two fallbacks.

    If nobody passes: the ``fallback_n`` listeners with the highest share among
    those with a ``mood`` play (ties by id); if nobody played the mood: the
    ``fallback_n`` lowest listener ids. The tier is decided once, globally.
    """
    # One row per listener, used by the main tier and both fallbacks and their
    # emptiness tests; materialized so the log is aggregated only once.
    return mood_listeners_from_shares(materialize(mood_shares_for(plays, tracks, mood)), min_share, fallback_n)


def mood_listeners_from_shares(shares: DataFrame, min_share: float = 0.3, fallback_n: int = 3) -> DataFrame:
    """``mood_listeners`` from per-listener ``mood_plays``, ``total_plays`` and ``share`` (best stored)."""
    above = shares.where(F.col("share") > F.lit(float(min_share))).select("user_id")
    highest = top_n(
        shares.where(F.col("mood_plays") > 0), [F.col("share").desc(), F.col("user_id").asc()], fallback_n
    ).select("user_id")
    # The shares hold every non-NULL listener once, so the last tier needs no
    # distinct over the log.
    lowest = top_n(shares.select("user_id"), [F.col("user_id").asc()], fallback_n)
    return first_nonempty(above, highest, lowest)


def recommendation_pool(tracks: DataFrame, mood: str = "Happy", fallback_n: int = 5) -> DataFrame:
    """Catalog songs of ``mood``; if there are none, the ``fallback_n`` lowest song ids."""
    lowest = top_n(catalog_songs(tracks), [F.col("song_id").asc()], fallback_n)
    return first_nonempty(songs_by_mood(tracks, mood), lowest)


def listening_history(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user_id, song_id) played by the given listeners; NULL song ids ignored."""
    return (
        plays.where(F.col("song_id").isNotNull())
        .select("user_id", "song_id")
        .join(users.select("user_id"), on="user_id", how="left_semi")
        .distinct()
    )


# Positions up to this bound are looked up in a broadcast table of at most
# this many rows. Most listeners' first unheard songs are among the first few
# positions, so a shuffled join on position would pile them into a few tasks.
HEAD_POSITIONS = 1024


def at_positions(rows: DataFrame, numbered: DataFrame) -> DataFrame:
    """Join rows carrying ``pos`` to the numbered songs, splitting the hot low positions off.

    Low positions (the hot keys) join a broadcast table bounded by
    ``HEAD_POSITIONS`` rows; the rest take an ordinary shuffled join.
    """
    head = F.broadcast(numbered.where(F.col("pos") <= HEAD_POSITIONS))
    tail = numbered.where(F.col("pos") > HEAD_POSITIONS)
    near = rows.where(F.col("pos") <= HEAD_POSITIONS).join(head, on="pos", how="inner")
    far = rows.where(F.col("pos") > HEAD_POSITIONS).join(tail, on="pos", how="inner")
    return near.unionByName(far)


def heard_near_start(heard_pos: DataFrame, k: int) -> DataFrame:
    """``user_id, pos`` of the heard places that can lie before a listener's first ``k`` unheard ones.

    A listener who heard n songs finds k others among the first n + k places.
    """
    n_heard = heard_pos.groupBy("user_id").agg(F.count("*").alias("__heard"))
    near = heard_pos.join(n_heard, on="user_id", how="inner").where(F.col("pos") <= F.col("__heard") + k)
    return materialize(near.select("user_id", "pos"))


def first_unheard(users: DataFrame, heard: DataFrame, numbered: DataFrame, k: int) -> DataFrame:
    """Per listener, the first ``k`` numbered songs not in their history.

    ``heard`` is the history of these listeners and no others. ``numbered`` has
    ``song_id``, ``pos`` (1..n) and any song details; the result has ``user_id``,
    ``pos`` and the same song columns. A listener who heard every numbered song
    gets no row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    heard_pos = heard_near_start(heard.join(numbered.select("song_id", "pos"), on="song_id", how="inner"), k)
    origins = heard_pos.unionByName(users.select("user_id", F.lit(0).cast("long").alias("pos")))
    candidates = origins.select("user_id", F.explode(F.sequence(F.col("pos") + 1, F.col("pos") + k)).alias("pos"))
    unheard = candidates.join(heard_pos, on=["user_id", "pos"], how="left_anti")
    first = unheard.withColumn("__rank", F.dense_rank().over(Window.partitionBy("user_id").orderBy("pos")))
    first = first.where(F.col("__rank") <= k).select("user_id", "pos").dropDuplicates(["user_id", "pos"])
    return at_positions(first, numbered)


def recommend_songs(
    plays: DataFrame,
    tracks: DataFrame,
    from_mood: str = "Sad",
    to_mood: str = "Happy",
    min_share: float = 0.3,
    k: int = 3,
    cohort_fallback_n: int = 3,
    pool_fallback_n: int = 5,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Up to ``k`` unheard ``to_mood`` songs for each listener of ``from_mood`` songs.

    Per listener, the first tier that gives any song wins and is never topped
    up: the ``k`` lowest-id unheard pool songs; else the ``k`` lowest-id unheard
    catalog songs; else the ``k`` lowest-id catalog songs. Ids order as text.
    ``shares`` may carry per-listener ``from_mood`` shares already computed
    (see ``mood_listeners_from_shares``).
    """
    # The cohort and its history are each used several times below; they are
    # materialized once so that later steps read them instead of re-running
    # the tier decision. The numberings store their sorted rows themselves,
    # and each tier's picks (at most k rows per listener) are stored too, so
    # later tiers and the final union read them instead of re-planning them.
    if shares is None:
        cohort = mood_listeners(plays, tracks, from_mood, min_share, cohort_fallback_n)
    else:
        cohort = mood_listeners_from_shares(shares, min_share, cohort_fallback_n)
    cohort = materialize(cohort)
    catalog = catalog_songs(tracks)
    heard = materialize(listening_history(plays, cohort))

    # Songs are numbered in id order; the details make the key unique (they
    # are also what the result carries).
    details = ("song_id", "title", "artist", "genre")
    pool_numbered = with_ordinal(
        recommendation_pool(tracks, to_mood, pool_fallback_n).select(*details), list(details), name="pos"
    )
    from_pool = materialize(first_unheard(cohort, heard, pool_numbered, k).select("user_id", *details))
    rest = cohort.join(from_pool.select("user_id"), on="user_id", how="left_anti")

    tiers = [from_pool]
    # Listeners who heard the whole pool are rare; the catalog is numbered
    # (a sort of the whole catalog) only when there is one.
    if not rest.isEmpty():
        catalog_numbered = with_ordinal(catalog.select(*details), list(details), name="pos")
        from_catalog = materialize(first_unheard(rest, heard.join(rest, "user_id", "left_semi"), catalog_numbered, k).select("user_id", *details))
        left = rest.join(from_catalog.select("user_id"), on="user_id", how="left_anti")
        # The first k catalog songs form a k-row table, so broadcasting it is safe.
        first_k = F.broadcast(catalog_numbered.where(F.col("pos") <= k))
        positions = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(k).cast("long"))).alias("pos")
        from_any = left.select("user_id", positions).join(first_k, on="pos", how="inner")
        tiers += [from_catalog, from_any.select("user_id", *details)]

    # The numberings carry the song details, so no join with the catalog is
    # needed here (most listeners share the same few songs, which would make
    # that join badly skewed).
    picked = reduce(lambda a, b: a.unionByName(b), tiers)
    return picked.select("user_id", "song_id", "title", "artist", "genre")

_SHARES_CTE = """
catalog AS (SELECT DISTINCT * FROM tracks),
shares AS (
  SELECT p.user_id, count(*) FILTER (WHERE c.mood = 'Sad') AS sad, count(*) AS total,
         (count(*) FILTER (WHERE c.mood = 'Sad'))::DOUBLE / count(*) AS share
  FROM plays p LEFT JOIN catalog c ON p.song_id = c.song_id
  WHERE p.user_id IS NOT NULL GROUP BY p.user_id),
t1 AS (SELECT user_id FROM shares WHERE share > 0.3),
t2 AS (SELECT user_id FROM shares WHERE sad > 0 ORDER BY share DESC, user_id LIMIT 3),
t3 AS (SELECT DISTINCT user_id FROM plays WHERE user_id IS NOT NULL ORDER BY user_id LIMIT 3),
cohort AS (
  SELECT user_id FROM t1
  UNION ALL SELECT user_id FROM t2 WHERE NOT EXISTS (SELECT 1 FROM t1)
  UNION ALL SELECT user_id FROM t3 WHERE NOT EXISTS (SELECT 1 FROM t1) AND NOT EXISTS (SELECT 1 FROM t2))
"""

SAD_LISTENERS_SQL = f"""
WITH {_SHARES_CTE}
SELECT user_id FROM cohort
"""

HAPPY_POOL_SQL = """
WITH catalog AS (SELECT DISTINCT * FROM tracks),
happy AS (SELECT * FROM catalog WHERE mood = 'Happy'),
lowest AS (SELECT * FROM catalog ORDER BY song_id LIMIT 5)
SELECT * FROM happy
UNION ALL SELECT * FROM lowest WHERE NOT EXISTS (SELECT 1 FROM happy)
"""

LISTENING_HISTORY_SQL = f"""
WITH {_SHARES_CTE}
SELECT DISTINCT p.user_id, p.song_id FROM plays p
WHERE p.song_id IS NOT NULL AND p.user_id IN (SELECT user_id FROM cohort)
"""

# Written the naive way on purpose: every (listener, song) pair is formed and
# filtered with NOT EXISTS, which checks the linear-time plan above.
HAPPY_RECOMMENDATIONS_SQL = f"""
WITH {_SHARES_CTE},
happy AS (SELECT * FROM catalog WHERE mood = 'Happy'),
pool AS (
  SELECT * FROM happy
  UNION ALL SELECT * FROM (SELECT * FROM catalog ORDER BY song_id LIMIT 5) WHERE NOT EXISTS (SELECT 1 FROM happy)),
heard AS (SELECT DISTINCT user_id, song_id FROM plays WHERE song_id IS NOT NULL),
tier1 AS (
  SELECT u.user_id, s.song_id FROM cohort u, pool s
  WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.user_id = u.user_id AND h.song_id = s.song_id)
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY s.song_id) <= 3),
tier2 AS (
  SELECT u.user_id, s.song_id FROM cohort u, catalog s
  WHERE u.user_id NOT IN (SELECT user_id FROM tier1)
    AND NOT EXISTS (SELECT 1 FROM heard h WHERE h.user_id = u.user_id AND h.song_id = s.song_id)
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY s.song_id) <= 3),
tier3 AS (
  SELECT u.user_id, s.song_id FROM cohort u, (SELECT song_id FROM catalog ORDER BY song_id LIMIT 3) s
  WHERE u.user_id NOT IN (SELECT user_id FROM tier1) AND u.user_id NOT IN (SELECT user_id FROM tier2)),
picked AS (SELECT * FROM tier1 UNION ALL SELECT * FROM tier2 UNION ALL SELECT * FROM tier3)
SELECT p.user_id, p.song_id, c.title, c.artist, c.genre
FROM picked p JOIN catalog c ON p.song_id = c.song_id
"""
