"""Listeners grouped by taste, and songs recommended from what similar listeners play.

A listener's profile is the share of their plays in each genre and mood and at
night. K-means groups the profiles. A song's score for a group is the mean of its
share of the group's plays and its share of all plays, so small groups lean on
what everybody plays.

Songs are numbered per group from best to worst. A listener's first ``k`` unheard
songs lie within ``k`` places after the group's start or after a song they heard,
so candidates come from the listener's own history and never from pairing
listeners with all songs. A song heard so far down that ``k`` unheard ones come
before it gives no candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.columns import is_night, ntz, ratio
from playstats.functions.labels import GENRES, MOODS
from playstats.operators.catalog import enrich
from playstats.operators.materialize import materialize
from playstats.operators.ordinal import with_ordinal
from playstats.operators.ranking import top_n_per_group

SEGMENTS = 8
LEARN_BEFORE = dt.date(2025, 3, 26)
SHARES = (*GENRES, *MOODS, "night")


def taste_profiles(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per non-NULL listener: the share of all their plays in each genre, in each mood and at night."""
    played = enrich(
        plays.where(F.col("user_id").isNotNull()).select("user_id", "song_id", "played_at"), tracks, ("genre", "mood")
    )
    tests = {
        **{genre: F.col("genre") == genre for genre in GENRES},
        **{mood: F.col("mood") == mood for mood in MOODS},
        "night": is_night(F.col("played_at")),
    }
    return played.groupBy("user_id").agg(
        *[ratio(F.count_if(test), F.count("*")).alias(name) for name, test in tests.items()]
    )


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre, and its number."""
    distances = []
    for number, centre in enumerate(centres):
        squares = [(F.col(f"`{name}`") - float(x)) ** 2 for name, x in zip(SHARES, centre, strict=True)]
        distances.append(F.struct(sum(squares[1:], squares[0]).alias("distance"), F.lit(number).alias("segment")))
    return F.array_min(F.array(*distances))


def segment_listeners(profiles: DataFrame, segments: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """``profiles`` (best stored) with the ``segment`` of each listener, 0 to ``segments`` - 1.

    K-means can end with fewer groups than asked for when profiles are few or
    much alike. Then the profile farthest from its group starts one of its own,
    as long as different profiles share a group. No profiles give no rows.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(profiles)
    kmeans = KMeans(k=segments, seed=seed, initSteps=5, maxIter=100, tol=1e-6)
    centres = [list(centre) for centre in kmeans.fit(vectors).clusterCenters()]
    for _ in range(segments):
        grouped = profiles.withColumn("nearest", _nearest(centres))
        farthest = grouped.groupBy("nearest.segment").agg(
            F.max_by(F.struct("nearest.distance", *[f"`{name}`" for name in SHARES]), "nearest.distance").alias("far")
        ).collect()  # one row per segment
        centres = [centres[row.segment] for row in farthest]
        distance, *profile = max(row.far for row in farthest)
        if len(centres) == segments or distance < 1e-12:
            break
        centres.append(profile)
    return profiles.withColumn("segment", _nearest(centres)["segment"])


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: its listeners and their mean profile."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("listeners"), *[F.avg(f"`{name}`").alias(name) for name in SHARES]
    )


def song_ranking(likes: DataFrame, listeners: DataFrame) -> DataFrame:
    """Every liked song once per segment with its ``score`` there, numbered from best to worst in ``pos``.

    ``likes`` has the plays per listener and song, ``listeners`` their segment.
    """
    segments = listeners.select("segment").distinct()
    per_segment = materialize(
        likes.join(listeners, "user_id").groupBy("segment", "song_id").agg(F.sum("plays").alias("plays"))
    )
    overall = per_segment.groupBy("song_id").agg(F.sum("plays").alias("all_plays"))
    totals = per_segment.groupBy("segment").agg(F.sum("plays").alias("segment_total"))
    total = per_segment.agg(F.sum("plays")).scalar()
    # One list of all segments, at most SEGMENTS long, is attached to each song.
    numbers = segments.agg(F.collect_list("segment")).scalar()
    score = (ratio(F.coalesce("plays", F.lit(0)), F.col("segment_total")) + ratio(F.col("all_plays"), total)) / 2
    scored = (
        overall.withColumn("segment", F.explode(numbers))
        .join(per_segment, ["segment", "song_id"], "left")
        .join(F.broadcast(totals), "segment")
        .select("segment", "song_id", score.alias("score"))
    )
    return with_ordinal(scored, ["segment", F.col("score").desc(), "song_id"], name="pos")


def best_unheard(listeners: DataFrame, heard: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    """Per listener, the ``k`` best songs of their segment's ranking that they have not heard."""
    starts = F.broadcast(ranking.groupBy("segment").agg((F.min("pos") - 1).alias("start")))
    songs = heard.groupBy("user_id").agg(F.count("*").alias("songs"))
    places = ranking.join(starts, "segment").select("segment", "song_id", "pos", (F.col("pos") - F.col("start")).alias("place"))
    # Who heard n songs finds k others among the first n + k places.
    near = materialize(
        heard.join(listeners.join(songs, "user_id"), "user_id").join(places, ["segment", "song_id"])
        .where(F.col("place") <= F.col("songs") + k)
        .select("user_id", "segment", "pos", F.floor(F.log2("place")).cast("int").alias("level"))
    )
    # Level n has the places from 2^n on. It matters if fewer than k places before it are unheard.
    lower = Window.partitionBy("user_id").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = near.groupBy("user_id", "level").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    reached = levels.where(F.pow(F.lit(2), "level") - 1 - F.col("before") < k).select("user_id", "level")
    heard_pos = near.join(reached, ["user_id", "level"]).drop("level")
    origins = heard_pos.unionByName(listeners.join(starts, "segment").withColumnRenamed("start", "pos"))
    candidates = origins.select("user_id", "segment", F.explode(F.sequence(F.col("pos") + 1, F.col("pos") + k)).alias("pos"))
    unheard = candidates.distinct().join(heard_pos, ["user_id", "segment", "pos"], "left_anti")
    first = top_n_per_group(unheard, ["user_id"], [F.col("pos")], k, position="position")
    # Places past the end of the segment's ranking find no song of that segment here.
    return first.join(ranking, ["segment", "pos"]).select("user_id", "position", "song_id", "score")


def taste_recommendations(
    plays: DataFrame, tracks: DataFrame, learn_before: dt.date = LEARN_BEFORE, k: int = 10
) -> tuple[DataFrame, DataFrame]:
    """``k`` unheard songs for each listener, learned from plays before a date, and a report on them.

    The report compares the recommended pairs with the ``k`` most played unheard
    songs: how many of each were played from that date on.
    """
    known = tracks.select("song_id").distinct()
    learned = plays.where((F.col("played_at") < ntz(learn_before)) & F.col("user_id").isNotNull()).join(
        known, "song_id", "left_semi"
    )
    likes = materialize(learned.groupBy("user_id", "song_id").agg(F.count("*").alias("plays")))
    heard = likes.select("user_id", "song_id")
    segmented = segment_listeners(materialize(taste_profiles(learned, tracks))).select("user_id", "segment")
    listeners = materialize(segmented)
    everyone = listeners.withColumn("segment", F.lit(0))

    later = plays.where(F.col("played_at") >= ntz(learn_before)).select("user_id", "song_id").distinct()
    later = later.withColumn("played", F.lit(1))
    results, reports = [], []
    for method, groups in (("similar listeners", listeners), ("most played", everyone)):
        picked = materialize(best_unheard(groups, heard, song_ranking(likes, groups), k))
        results.append(picked)
        reports.append(
            picked.join(later, ["user_id", "song_id"], "left").agg(
                F.lit(method).alias("method"), F.count("*").alias("recommended"), F.count("played").alias("played"),
                F.try_divide(F.count("played"), F.count("*")).alias("share"),
            )
        )
    return results[0], reports[0].unionByName(reports[1])
