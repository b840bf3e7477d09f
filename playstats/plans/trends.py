"""What changes from week to week: songs whose plays jump, and listeners who come back.

Both read the clean log: unusable rows are out, and a play counts once however
often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.columns import week_start
from playstats.operators.materialize import materialize
from playstats.plans.play_log import classify_plays, merge_deliveries
from playstats.session import ROWS_A_TASK, tasks_for

LEAST_WEEK_PLAYS = 10
LEAST_GROWTH = 3
_WEEK = 7


def song_breakouts(plays: DataFrame, least_plays: int = LEAST_WEEK_PLAYS, least_growth: int = LEAST_GROWTH) -> DataFrame:
    """Songs and dates on which a song's plays of seven dates first reach ``least_growth`` times those of the seven before.

    A song has to fall below that, or below ``least_plays``, before it can break
    out again. The first 13 dates of the log have no two full weeks and are not
    judged. Windows run over one row per song and date, so a hit song has no more
    rows than the log has dates. Songs are dealt to tasks by their number of rows,
    because each can become seven.
    """
    clean = merge_deliveries(classify_plays(plays))
    daily = materialize(clean.groupBy("song_id", F.to_date("played_at").alias("day")).agg(F.count("*").alias("n")))
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))

    song = Window.partitionBy("song_id")
    by_day = song.orderBy("day")
    dealt = daily.repartition(tasks_for(daily, ROWS_A_TASK // 2), "song_id")
    enough = dealt.withColumn("total", F.sum("n").over(song)).where(F.col("total") >= least_plays)
    # A song can be up on dates without plays, as long as the last one is less than a week ago.
    last = F.least(F.date_add("day", _WEEK - 1), F.date_sub(F.lead("day").over(by_day), 1), span.select("last_day").scalar())
    dates = enough.withColumn("last", last).withColumn("date", F.explode(F.sequence("day", "last"))).select(
        "song_id", "date", F.when(F.col("date") == F.col("day"), F.col("n")).otherwise(0).alias("n")
    )
    by_date = song.orderBy(F.unix_date("date"))
    counted = dates.select(
        "song_id", "date",
        F.sum("n").over(by_date.rangeBetween(1 - _WEEK, 0)).alias("week_plays"),
        F.coalesce(F.sum("n").over(by_date.rangeBetween(1 - 2 * _WEEK, -_WEEK)), F.lit(0)).alias("previous_week_plays"),
    )
    up = (F.col("week_plays") >= least_plays) & (F.col("week_plays") >= least_growth * F.col("previous_week_plays"))
    judged = F.col("date") >= F.date_add(span.select("first_day").scalar(), 2 * _WEEK - 1)
    rising = counted.where(judged & up).withColumn("up_before", F.lag("date").over(song.orderBy("date")))
    return rising.where(~F.col("up_before").eqNullSafe(F.date_sub("date", 1))).select(
        "song_id", F.col("date").alias("breakout_date"), "week_plays", "previous_week_plays"
    )


def listener_retention(plays: DataFrame) -> DataFrame:
    """Per week in which listeners first play, and number of weeks later: how many of them play, and their share.

    Weeks start on Monday. Only one row per listener and week is compared, so busy
    accounts weigh no more than others.
    """
    usable = classify_plays(plays).where(F.col("reason").isNull())
    weeks = usable.select("user_id", F.to_date(week_start(F.col("played_at"))).alias("week")).distinct()
    cohort = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohort.groupBy("first_week", F.expr("int(datediff(week, first_week) div 7)").alias("weeks_later")).agg(
        F.count("*").alias("active")
    )
    # All of a cohort play in its first week, which makes it the largest number.
    sized = active.withColumn("cohort_size", F.max("active").over(Window.partitionBy("first_week")))
    return sized.select(
        "first_week", "weeks_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


SONG_BREAKOUTS_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, lower(trim(song_id, ' ')) AS song_id, played_at, duration_sec FROM plays
  WHERE user_id IS NOT NULL AND trim(song_id, ' ') <> '' AND played_at <> TIMESTAMP '1970-01-01 00:00:00'
    AND (duration_sec IS NULL OR duration_sec >= 0)),
dates AS (SELECT unnest(generate_series(min(played_at)::DATE, max(played_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM clean),
daily AS (SELECT song_id, played_at::DATE AS day, count(*) AS n FROM clean GROUP BY ALL),
filled AS (
  SELECT song_id, day, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT song_id FROM daily) CROSS JOIN dates LEFT JOIN daily USING (song_id, day)),
counted AS (
  SELECT song_id, day, sum(n) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week_plays,
         coalesce(sum(n) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS previous_week_plays
  FROM filled WINDOW w AS (PARTITION BY song_id ORDER BY day)),
judged AS (
  SELECT *, week_plays >= 10 AND week_plays >= 3 * previous_week_plays AS up
  FROM counted WHERE day >= (SELECT min(day) + 13 FROM dates))
SELECT song_id, day AS breakout_date, week_plays::BIGINT AS week_plays, previous_week_plays::BIGINT AS previous_week_plays
FROM judged QUALIFY up AND NOT coalesce(lag(up) OVER (PARTITION BY song_id ORDER BY day), false)
"""

LISTENER_RETENTION_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, date_trunc('week', played_at)::DATE AS week FROM plays
  WHERE user_id IS NOT NULL AND trim(song_id, ' ') <> '' AND played_at <> TIMESTAMP '1970-01-01 00:00:00'
    AND (duration_sec IS NULL OR duration_sec >= 0)),
started AS (SELECT user_id, min(week) AS first_week FROM clean GROUP BY user_id),
sizes AS (SELECT first_week, count(*) AS cohort_size FROM started GROUP BY first_week)
SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM clean JOIN started USING (user_id) JOIN sizes USING (first_week) GROUP BY first_week, week, cohort_size
"""
