"""Streaming jobs survive a micro-batch that fails after writing part of its output.

The plays are made up for this test and land as three files in arrival order.
A sink that writes and then fails on the second micro-batch stands in for a
crash; the query is then started again on the same checkpoint.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playstats.plans import segments
from playstats.session import default_parallelism
from playstats.sources.tables import PLAYS_SCHEMA
from playstats.streaming import export_files
from playstats.streaming import plays as live
from tests.oracle import assert_same

BASE = dt.datetime(2025, 3, 3)


def _file_rows(day: int):
    rows = []
    for i in range(40):
        user = f"u{i % 7}"
        played = BASE + dt.timedelta(days=day, hours=(i * 5) % 24, minutes=i)
        rows.append((user, f"s{i % 5}", played, 100 + i, played + dt.timedelta(minutes=3)))
    rows.append((None, "s1", BASE + dt.timedelta(days=day, hours=2), 50, BASE + dt.timedelta(days=day, hours=3)))
    rows.append(("u1", "s2", None, None, BASE + dt.timedelta(days=day, hours=4)))
    return rows


def _land(landing: str, days=(0, 1, 2)):
    os.makedirs(landing, exist_ok=True)
    schema = pa.schema(
        [
            ("user_id", pa.string()),
            ("song_id", pa.string()),
            ("played_at", pa.timestamp("us")),
            ("duration_sec", pa.int32()),
            ("ingested_at", pa.timestamp("us")),
        ]
    )
    all_rows = []
    for n, day in enumerate(days):
        rows = _file_rows(day)
        all_rows += rows
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        path = os.path.join(landing, f"{n:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    return all_rows


class FailOnce:
    """Writes like the real sink, then fails once on the chosen batch."""

    def __init__(self, sink, fail_batch: int, marker: str):
        self.sink, self.fail_batch, self.marker = sink, fail_batch, marker

    def __call__(self, df, batch_id):
        self.sink(df, batch_id)
        if batch_id == self.fail_batch and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise RuntimeError("made-up failure after the batch was written")


def test_night_owls_recover_from_a_failed_batch(spark, scratch):
    landing, log, ckpt = (os.path.join(scratch, p) for p in ("landing", "log", "ckpt"))
    rows = _land(landing)
    counts = live.night_counts(live.read_play_stream(spark, landing, files_per_batch=1))
    failing = FailOnce(live.UpdateLog(log), 1, os.path.join(scratch, "failed"))
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(failing)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        q.awaitTermination()
    live.start_night_owls(live.read_play_stream(spark, landing, files_per_batch=1), log, ckpt, available_now=True).awaitTermination()

    expected = segments.night_owls(spark.createDataFrame(rows, PLAYS_SCHEMA), min_ratio=0.3)
    assert_same(live.night_owls_view(spark, log), expected.toPandas(), ordered=True)


def test_plays_ingest_is_exactly_once_across_restarts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    rows = _land(landing, days=(0,))
    live.ingest_plays(live.read_play_stream(spark, landing), table, ckpt, available_now=True).awaitTermination()
    rows += _land(os.path.join(landing, "more"), days=(1, 2))
    live.ingest_plays(live.read_play_stream(spark, landing), table, ckpt, available_now=True).awaitTermination()
    live.ingest_plays(live.read_play_stream(spark, landing), table, ckpt, available_now=True).awaitTermination()
    got = spark.read.parquet(table)
    assert_same(got, spark.createDataFrame(rows, PLAYS_SCHEMA).toPandas())


def test_export_file_ingest_recovers_from_a_failed_batch(spark, scratch):
    from playstats.sources.exports import parse_listening_logs
    from playstats.sources.tables import CSV_EXPORTS_SCHEMA

    # Made-up export files: reordered header, a BOM, a bad line and a repeated line.
    files = {
        "exports/listening_logs_1.csv": [
            "﻿song_id,user_id,duration_sec,timestamp",
            "s1,u1,120,2025-03-04 01:02:03",
            "s1,u1,120,2025-03-04 01:02:03",
            "bad,line",
        ],
        "exports/listening_logs_2.csv": ["user_id,song_id,timestamp,duration_sec\r", "u2,s9,2025-03-05 10:00:00,x\r", ""],
        "exports/listening_logs_3.csv": ["user_id,song_id,timestamp,duration_sec", "u3,s3,2025-02-30 10:00:00,33"],
    }
    landing = os.path.join(scratch, "landing")
    for name, lines in files.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    rows_dir, rejected_dir, ckpt = (os.path.join(scratch, p) for p in ("rows", "rejected", "ckpt"))
    stream = export_files.read_export_files(spark, landing, files_per_batch=1)
    failing = FailOnce(export_files.ExportBatchWriter(rows_dir, rejected_dir), 1, os.path.join(scratch, "failed"))
    q = stream.writeStream.foreachBatch(failing).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        q.awaitTermination()
    export_files.start_log_file_ingest(
        spark, landing, rows_dir, rejected_dir, ckpt, available_now=True, files_per_batch=1
    ).awaitTermination()

    table = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    expected = parse_listening_logs(spark.createDataFrame(table, CSV_EXPORTS_SCHEMA))
    assert_same(export_files.ingested_rows(spark, rows_dir), expected.toPandas())
    assert export_files.rejected_rows(spark, rejected_dir).count() == 1


def _land_rows(landing: str, batches):
    os.makedirs(landing, exist_ok=True)
    schema = pa.schema(
        [
            ("user_id", pa.string()),
            ("song_id", pa.string()),
            ("played_at", pa.timestamp("us")),
            ("duration_sec", pa.int32()),
            ("ingested_at", pa.timestamp("us")),
        ]
    )
    for n, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        path = os.path.join(landing, f"{n:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def test_weekly_counts_survive_a_play_stamped_in_the_future(spark, scratch):
    from playstats.functions.columns import week_start
    from playstats.operators.ranking import top_n_per_group

    t = dt.datetime
    # Made-up plays; the second row was stamped two weeks after it arrived.
    first = [
        ("u1", "a", t(2025, 3, 4, 9), 100, t(2025, 3, 4, 9, 5)),
        ("u2", "b", t(2025, 3, 20, 9), 100, t(2025, 3, 4, 10)),
        ("u3", "a", t(2025, 3, 4, 11), 100, t(2025, 3, 4, 11, 1)),
    ]
    second = [
        ("u1", "c", t(2025, 3, 5, 8), 100, t(2025, 3, 5, 8, 2)),
        ("u2", "c", t(2025, 3, 5, 9), 100, t(2025, 3, 5, 9, 2)),
        ("u4", "a", t(2025, 3, 2, 9), 100, t(2025, 3, 5, 9, 3)),
    ]
    third = [
        ("u1", "b", t(2025, 3, 20, 10), 100, t(2025, 3, 20, 10, 1)),
        ("u5", "c", t(2025, 3, 12, 1), 100, t(2025, 3, 12, 1, 1)),
    ]
    landing, log, ckpt = (os.path.join(scratch, p) for p in ("landing", "log", "ckpt"))
    _land_rows(landing, [first, second, third])
    tracks = spark.createDataFrame([("a", "t", "x", "Pop", "Happy")], "song_id string, title string, artist string, genre string, mood string")
    live.start_weekly_top_songs(live.read_play_stream(spark, landing), log, ckpt, available_now=True).awaitTermination()

    plays = spark.createDataFrame(first + second + third, PLAYS_SCHEMA)
    counted = plays.where(F.col("ingested_at") <= F.col("played_at") + F.expr("INTERVAL 48 HOURS"))
    counts = counted.groupBy(week_start(F.col("played_at")).alias("week_start"), "song_id").count()
    expected = top_n_per_group(
        counts, ["week_start"], [F.col("count").desc(), F.col("song_id").asc()], 10, position="position"
    )
    got = live.weekly_top_songs_view(spark, log, tracks)
    a = sorted((r["week_start"], r["song_id"], r["play_count"], r["position"]) for r in got.collect())
    b = sorted((r["week_start"], r["song_id"], r["count"], r["position"]) for r in expected.collect())
    assert a == b
    assert ("c", 2) in {(r[1], r[2]) for r in a}


def test_a_backlog_of_files_is_taken_in_few_batches(spark, scratch):
    """Thirty made-up files of one play each land before the job starts."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for k in range(30):
        with open(os.path.join(landing, f"listening_logs_{k}.csv"), "w", encoding="utf-8") as out:
            out.write(f"user_id,song_id,timestamp,duration_sec\nu{k},s1,2025-03-04 01:02:03,60\n")
    rows_dir, rejected_dir, ckpt = (os.path.join(scratch, p) for p in ("rows", "rejected", "ckpt"))
    export_files.start_log_file_ingest(spark, landing, rows_dir, rejected_dir, ckpt, available_now=True).awaitTermination()
    assert export_files.ingested_rows(spark, rows_dir).count() == 30
    tasks = default_parallelism(spark)
    assert len([name for name in os.listdir(rows_dir) if name.startswith("batch_id=")]) <= -(-30 // (2 * tasks))
