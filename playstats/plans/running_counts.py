"""Plays per listener and genre, kept up to date from each day's new plays.

The counts are a stored table that takes in one day of arrivals at a time, so
the log is never counted again. There are two copies. A day's plays are added to
the newer copy and written over the older one in a single write, together with
the list of days that are in it. Until that write is complete, the newer copy is
the table, also after a stop at any moment; from then on, the written one is. A
day on the list is not added again. However many days were added, at most two
rows are stored for each key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.columns import is_night, ntz
from playstats.operators.catalog import enrich
from playstats.operators.materialize import stored_meanwhile

KEYS = ("user_id", "genre")
COUNTS = ("plays", "night_plays", "sad_plays")
_SCHEMA = "user_id string, genre string, plays long, night_plays long, sad_plays long, day date"
_COPIES = ("a", "b")


def count_listening(plays: DataFrame, tracks: DataFrame, mood: str = "Sad") -> DataFrame:
    """Per day of arrival, listener and genre, NULL being one value in each: all plays, night plays and plays of ``mood``."""
    arrived = plays.select("user_id", "song_id", "played_at", F.to_date("ingested_at").alias("arrived"))
    return enrich(arrived, tracks, ("genre", "mood")).groupBy("arrived", *KEYS).agg(
        F.count("*").alias("plays"),
        F.count_if(is_night(F.col("played_at"))).alias("night_plays"),
        F.count_if(F.col("mood") == mood).alias("sad_plays"),
    )


class RunningCounts:
    """The counts stored in ``folder``, which is shared by the cluster. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _complete(self, copy: str) -> DataFrame | None:
        """A copy's rows, or None if it was never written to its end."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{copy}/_SUCCESS")
        if not path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path):
            return None
        return self._spark.read.schema(_SCHEMA).parquet(f"{self._folder}/{copy}")

    def _newest(self) -> tuple[str, DataFrame, set[dt.date]]:
        """The copy to write next, the current rows and the days in them."""
        best = (_COPIES[0], self._spark.createDataFrame([], _SCHEMA), set())
        for copy, other in (_COPIES, _COPIES[::-1]):
            rows = self._complete(copy)
            if rows is not None:
                days = {row.day for row in rows.where("day is not null").select("day").collect()}
                if len(days) > len(best[2]):
                    best = (other, rows, days)
        return best

    def days(self) -> set[dt.date]:
        """The days of arrival that are counted."""
        return self._newest()[2]

    def read(self) -> DataFrame:
        """``user_id, genre, plays, night_plays, sad_plays`` over all days added so far."""
        return self._newest()[1].where("day is null").select(*KEYS, *COUNTS)

    def _add_counts(self, counted: DataFrame, day: dt.date) -> bool:
        """Add a day's counts; False if that day is in the stored ones already."""
        copy, rows, days = self._newest()
        if day in days:
            return False
        counts = rows.where("day is null").select(*KEYS, *COUNTS).unionByName(counted.select(*KEYS, *COUNTS))
        # A listener's rows stay side by side, which takes fewer bytes when they are moved and stored.
        total = counts.repartition("user_id").groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in COUNTS])
        total = total.sortWithinPartitions(*KEYS).withColumn("day", F.lit(None).cast("date"))
        listed = self._spark.createDataFrame([(None, None, None, None, None, d) for d in sorted(days | {day})], _SCHEMA)
        total.unionByName(listed.coalesce(1)).write.mode("overwrite").parquet(f"{self._folder}/{copy}")
        return True

    def add(self, log: DataFrame, tracks: DataFrame, day: dt.date) -> bool:
        """Add the plays of ``log`` that arrived on ``day``; False if they are in the counts already."""
        arrived = log.where((F.col("ingested_at") >= ntz(day)) & (F.col("ingested_at") < ntz(day + dt.timedelta(days=1))))
        return self._add_counts(count_listening(arrived, tracks), day)

    def add_new_days(self, log: DataFrame, tracks: DataFrame) -> list[dt.date]:
        """Add every day of arrival in ``log`` that is not counted yet, one after another.

        Their plays meet the catalog together, so that it does not move again for each day.
        """
        at = F.col("ingested_at")
        arrivals = log.select(F.to_date(at).alias("day")).where("day is not null").distinct().collect()
        days = sorted({row.day for row in arrivals} - self.days())
        if not days:
            return []
        new = log.where((at >= ntz(days[0])) & (at < ntz(days[-1] + dt.timedelta(days=1))) & F.to_date(at).isin(days))
        with stored_meanwhile(count_listening(new, tracks).sortWithinPartitions("arrived", *KEYS)) as counted:
            return [day for day in days if self._add_counts(counted.where(F.col("arrived") == day), day)]


INCREMENTAL_LISTENER_COUNTS_SQL = """
WITH catalog AS (SELECT DISTINCT song_id, genre, mood FROM tracks)
SELECT user_id, genre, count(*) AS plays,
       count(*) FILTER (WHERE hour(played_at) < 5) AS night_plays,
       count(*) FILTER (WHERE mood = 'Sad') AS sad_plays
FROM plays LEFT JOIN catalog USING (song_id) GROUP BY user_id, genre
"""
