"""What single accounts do: which artists their fee goes to, and whether several people use them.

Both read the clean log, where a play counts once however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.columns import event_time, week_start
from playstats.operators.catalog import distinct_catalog
from playstats.plans.play_log import classify_plays, merge_deliveries

JOINT_ARTISTS = " & "


def artist_payouts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per month and artist: the units received, plays and listeners, where each listener pays one unit a month.

    A listener's unit is divided equally over their plays of known artists; joint
    artists share a play. Plays are counted per listener and artist before
    anything is divided, so an account with very many plays has few rows.
    """
    clean = merge_deliveries(classify_plays(plays)).select(
        "user_id", "song_id", F.trunc(F.to_date("played_at"), "month").alias("month")
    )
    songs = distinct_catalog(tracks, ("artist",)).where(F.col("artist").isNotNull())
    heard = clean.join(songs, "song_id").groupBy("month", "user_id", "artist").agg(F.count("*").alias("n"))
    listener = Window.partitionBy("month", "user_id")
    names = F.array_distinct(F.split("artist", JOINT_ARTISTS))
    shares = (
        heard.withColumn("share", F.col("n") / F.sum("n").over(listener) / F.size(names))
        .select("month", "user_id", "n", "share", F.explode(names).alias("artist"))
    )
    return shares.groupBy("month", "artist").agg(
        F.sum("share").alias("payout"), F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def simultaneous_plays(plays: DataFrame) -> DataFrame:
    """Per listener: the most plays that run at one moment, when that is first so, and the seconds with two or more.

    A play ends just before ``duration_sec`` seconds have passed, so one that
    starts then does not overlap it. Starts and ends are put in order per listener
    and week, so a very busy account is spread over many tasks. What runs on when
    a week begins, and when the next change comes, is known from one row per
    listener and week. Weeks keep these rows few: most listeners play only a few
    songs a day.
    """
    running = merge_deliveries(classify_plays(plays)).where(F.col("duration_sec") > 0)
    end = F.col("played_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("duration_sec"))
    edges = F.explode(F.array(
        F.struct(F.col("played_at").alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))
    ))
    week = F.to_date(week_start(F.col("edge.at"))).alias("week")
    changes = (
        running.select("user_id", edges.alias("edge")).select("user_id", week, "edge.*")
        .where(F.col("week").isNotNull())  # as the join below asks; said here, both of its sides share one shuffle
        .repartition("user_id", "week").groupBy("user_id", "week", "at").agg(F.sum("change").alias("change"))
    )
    weeks = Window.partitionBy("user_id").orderBy("week")
    by_week = changes.groupBy("user_id", "week").agg(F.sum("change").alias("change"), F.min("at").alias("first_at")).select(
        "user_id", "week",
        F.coalesce(F.sum("change").over(weeks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first_at").over(weeks).alias("next_week_at"),
    )
    within_week = Window.partitionBy("user_id", "week").orderBy("at")
    until = F.coalesce(F.lead("at").over(within_week), "next_week_at")
    levels = changes.join(by_week, ["user_id", "week"]).select(
        "user_id", "at", (F.col("before") + F.sum("change").over(within_week)).alias("at_once"),
        (F.unix_micros(event_time(until)) - F.unix_micros(event_time(F.col("at")))).alias("micros"),
    )
    per_level = levels.groupBy("user_id", "at_once").agg(F.min("at").alias("at"), F.sum("micros").alias("micros"))
    top = F.max(F.struct("at_once", "at"))
    overlap = F.coalesce(F.sum(F.when(F.col("at_once") > 1, F.col("micros"))), F.lit(0)) / 1e6
    return per_level.groupBy("user_id").agg(top.alias("top"), overlap.alias("overlap_sec")).select(
        "user_id", F.col("top.at_once").alias("most_at_once"), F.col("top.at").alias("reached_at"), "overlap_sec"
    )


_CLEAN_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, lower(trim(song_id, ' ')) AS song_id, played_at, duration_sec FROM plays
  WHERE user_id IS NOT NULL AND trim(song_id, ' ') <> '' AND played_at <> TIMESTAMP '1970-01-01 00:00:00'
    AND (duration_sec IS NULL OR duration_sec >= 0)),
"""

ARTIST_PAYOUTS_SQL = _CLEAN_SQL + """
heard AS (
  SELECT date_trunc('month', played_at)::DATE AS month, user_id, list_distinct(string_split(artist, ' & ')) AS names,
         count(*) OVER (PARTITION BY date_trunc('month', played_at), user_id) AS n
  FROM clean JOIN (SELECT DISTINCT song_id, artist FROM tracks) USING (song_id) WHERE artist IS NOT NULL),
shared AS (SELECT month, user_id, unnest(names) AS artist, 1 / n / len(names) AS share FROM heard)
SELECT month, artist, sum(share) AS payout, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM shared GROUP BY ALL
"""

SIMULTANEOUS_PLAYS_SQL = _CLEAN_SQL + """
edges AS (
  SELECT user_id, played_at AS moment, 1 AS change FROM clean WHERE duration_sec > 0
  UNION ALL SELECT user_id, played_at + to_seconds(duration_sec), -1 FROM clean WHERE duration_sec > 0),
changes AS (SELECT user_id, moment, sum(change) AS change FROM edges GROUP BY ALL),
levels AS (
  SELECT user_id, moment, sum(change) OVER w AS at_once, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS micros
  FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY moment)),
most AS (SELECT *, max(at_once) OVER (PARTITION BY user_id) AS highest FROM levels)
SELECT user_id, highest::BIGINT AS most_at_once, min(moment) FILTER (WHERE at_once = highest) AS reached_at,
       coalesce(sum(micros) FILTER (WHERE at_once > 1), 0) / 1e6 AS overlap_sec
FROM most GROUP BY user_id, highest
"""
