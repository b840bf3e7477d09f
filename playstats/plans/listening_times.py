"""When people listen: sittings of one listener, and the week's rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def listening_sessions(plays: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Plays of one listener, split where one starts more than ``gap_minutes`` after the one before.

    Plays are ordered per listener and day, so the log of a very busy account is
    spread over many tasks. What a day needs from earlier days (the last play and
    the start of the session that is still open) comes from one row per listener
    and day. Plays without a listener or time are left out.
    """
    heard = (
        plays.where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull())
        .select("user_id", "song_id", "played_at", "duration_sec", F.to_date("played_at").alias("day"))
    )
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within_day = Window.partitionBy("user_id", "day").orderBy("played_at")

    last_plays = heard.groupBy("user_id", "day").agg(F.max("played_at").alias("last_play"))
    last_plays = last_plays.select("user_id", "day", F.max("last_play").over(earlier_days).alias("day_before"))
    before = F.coalesce(F.lag("played_at").over(within_day), "day_before")
    opens = before.isNull() | (F.col("played_at") > before + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    marked = heard.join(last_plays, ["user_id", "day"]).withColumn("opened", F.when(opens, F.col("played_at")))

    open_sessions = marked.groupBy("user_id", "day").agg(F.max("opened").alias("last_opened"))
    open_sessions = open_sessions.select("user_id", "day", F.max("last_opened").over(earlier_days).alias("still_open"))
    start = F.coalesce(F.max("opened").over(within_day), "still_open")
    return (
        marked.join(open_sessions, ["user_id", "day"]).withColumn("session_start", start)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("played_at").alias("session_end"),
            F.count("*").alias("plays"),
            F.count_distinct("song_id").alias("songs"),
            F.sum("duration_sec").alias("listened_sec"),
        )
    )


def weekday_hour_listening(plays: DataFrame) -> DataFrame:
    """Plays, dates, listeners and mean listen time per weekday (1 is Monday) and hour of the wall clock."""
    day = F.to_date("played_at")
    return (
        plays.where(F.col("played_at").isNotNull())
        .groupBy((F.weekday(day) + 1).alias("weekday"), F.hour("played_at").alias("hour"))
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct(day).alias("play_dates"),
            F.count_distinct("user_id").alias("listeners"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
    )


LISTENING_SESSIONS_SQL = """
WITH heard AS (SELECT * FROM plays WHERE user_id IS NOT NULL AND played_at IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN played_at <= lag(played_at) OVER w + INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS opens
  FROM heard WINDOW w AS (PARTITION BY user_id ORDER BY played_at)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY played_at) AS session FROM marked)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
       count(DISTINCT song_id) AS songs, sum(duration_sec)::BIGINT AS listened_sec
FROM numbered GROUP BY user_id, session
"""

WEEKDAY_HOUR_LISTENING_SQL = """
SELECT isodow(played_at)::INT AS weekday, hour(played_at)::INT AS hour, count(*) AS plays,
       count(DISTINCT played_at::DATE) AS play_dates, count(DISTINCT user_id) AS listeners,
       avg(duration_sec) AS avg_duration_sec
FROM plays WHERE played_at IS NOT NULL GROUP BY ALL
"""
