"""CSV results, the batch run, approximate answers and export parsing."""

import glob
import math
import os

import pytest

from playstats.plans import jobs, segments
from playstats.sources import exports
from playstats.sources.csv_files import read_csv, read_logs, read_songs, write_csv
from playstats.sources.tables import CSV_EXPORTS_SCHEMA, PLAYS_SCHEMA, TRACKS_SCHEMA, read_tables
from tests.oracle import duckdb_frame


def test_csv_round_trip(spark, scratch):
    import datetime as dt

    # Made-up catalog rows with commas, quotes, edge spaces, non-ASCII and NULLs.
    songs = [
        ("a1", 'He said "hi", twice', "The Foxes & Owls", "Pop", "Happy"),
        ("a2", "  padded title ", None, "R & B", ""),
        ("a3", "Café ünïcode", "Zoë", None, "Sad"),
    ]
    plays = [
        ("u1", "a1", dt.datetime(2025, 3, 3, 0, 0, 1), 12, dt.datetime(2025, 3, 3, 0, 1)),
        (None, "a2", None, None, dt.datetime(2025, 3, 4, 5, 6, 7)),
    ]
    songs_df = spark.createDataFrame(songs, TRACKS_SCHEMA)
    plays_df = spark.createDataFrame(plays, PLAYS_SCHEMA)
    write_csv(songs_df, os.path.join(scratch, "songs"), single_file=True)
    write_csv(plays_df, os.path.join(scratch, "logs"))
    back_songs = {r["song_id"]: r for r in read_songs(spark, os.path.join(scratch, "songs")).collect()}
    assert back_songs["a1"] == songs_df.collect()[0]
    assert back_songs["a3"] == songs_df.collect()[2]
    # An empty string is written quoted but Spark's reader returns it as NULL.
    assert back_songs["a2"]["title"] == "  padded title " and back_songs["a2"]["mood"] is None
    back = read_logs(spark, os.path.join(scratch, "logs")).collect()
    assert sorted(back, key=str) == sorted(plays_df.collect(), key=str)
    assert len(glob.glob(os.path.join(scratch, "songs", "part-*.csv"))) == 1
    inferred = read_logs(spark, os.path.join(scratch, "logs"), infer_schema=True)
    assert dict(inferred.dtypes)["duration_sec"] == "int" and inferred.count() == 2


def test_batch_run_is_repeatable_and_matches_each_analysis(spark, sf0001, scratch):
    first = {r["output_name"]: r["row_count"] for r in jobs.analysis_batch_run(spark, sf0001, scratch).collect()}
    again = {r["output_name"]: r["row_count"] for r in jobs.analysis_batch_run(spark, sf0001, scratch).collect()}
    assert first == again
    assert set(first) == set(jobs.PUBLISHED)
    tables = read_tables(spark, sf0001)
    for name, (analysis, single_file, _) in jobs.PUBLISHED.items():
        alone = analysis(tables)
        assert first[name] == alone.count()
        written = read_csv(spark, os.path.join(scratch, name), alone.schema)
        assert sorted(map(str, written.collect())) == sorted(map(str, alone.collect()))
        parts = glob.glob(os.path.join(scratch, name, "part-*.csv"))
        if single_file:
            assert len(parts) == 1


def test_batch_run_after_a_partial_earlier_run(spark, sf0001, scratch):
    # A stop after some folders were written (and one left half-written) is
    # followed by a full run into the same root.
    jobs.publish(spark, sf0001, "night_owl_users", scratch)
    with open(os.path.join(scratch, "user_favorite_genres.partial"), "w") as marker:
        marker.write("left behind by a stopped run\n")
    os.makedirs(os.path.join(scratch, "top_songs_this_week"), exist_ok=True)
    with open(os.path.join(scratch, "top_songs_this_week", "part-00000-stale.csv"), "w") as stale:
        stale.write("song_id,title,artist,genre,play_count\nzz,stale,stale,stale,1\n")
    counts = {r["output_name"]: r["row_count"] for r in jobs.analysis_batch_run(spark, sf0001, scratch).collect()}
    fresh = jobs.top_songs_result(spark, sf0001).count()
    assert counts["top_songs_this_week"] == fresh
    assert not glob.glob(os.path.join(scratch, "top_songs_this_week", "*stale*"))


def test_approx_median_within_rank_bound(spark, sf001):
    t = read_tables(spark, sf001)
    scores = segments.loyalty_scores(t.plays, t.tracks)
    values = sorted(r["loyalty_score"] for r in scores.select("loyalty_score").collect())
    n = len(values)
    got = segments.loyalty_threshold_approx(scores).collect()[0]
    target = math.ceil(n / 2)
    slack = math.ceil(0.01 * n)
    allowed = {values[p - 1] for p in range(max(1, target - slack), min(n, target + slack) + 1)}
    assert got["median_loyalty"] in allowed
    assert got["threshold"] == pytest.approx(max(0.33, 1.1 * got["median_loyalty"]))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_listeners_within_five_percent(spark, folder):
    from tests.conftest import data_root

    tables = os.path.join(data_root(), folder)
    got = jobs.approx_unique_listeners(spark, tables).collect()[0]["listeners"]
    exact = duckdb_frame(tables, "SELECT count(DISTINCT user_id) AS n FROM plays").iloc[0]["n"]
    assert abs(got - exact) <= 0.05 * exact


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows.extend((name, i + 1, line) for i, line in enumerate(lines))
    return spark.createDataFrame(rows, CSV_EXPORTS_SCHEMA)


def test_log_export_parsing_rules(spark):
    # Made-up export files exercising each parsing rule.
    lines = _lines(
        spark,
        {
            "exports/listening_logs_a.csv": [
                "﻿duration_sec,timestamp,song_id,user_id\r",
                "200,2025-03-14 10:22:05,s1,u1\r",
                "",
                "duration_sec,timestamp,song_id,user_id",
                "12.5,2025/03/14 10:22:05,s2,u2",
                " 200,2025-02-30 10:00:00,s3,u3",
                "abc,yesterday,\"s4\",",
                "-1,2025-03-14T10:22:05,s5,u5",
                "1,2,3",
                "1,2,3,4,5",
                "99999999999,2025-03-14 10:22:60,s6,u6",
            ],
            "exports/songs_metadata_a.csv": [
                "song_id,title,artist,genre,mood",
                'n1,"Title, with comma","The ""Quoted"" Band", Metal,HAPPY',
                ",No id,Someone,Pop,Sad",
                "n2,Only four,fields,Pop",
            ],
        },
    )
    rows = {r["line_no"]: r for r in exports.parse_listening_logs(lines).collect()}
    assert sorted(rows) == [2, 5, 6, 7, 8, 11]
    assert rows[2]["user_id"] == "u1" and rows[2]["song_id"] == "s1" and rows[2]["duration_sec"] == 200
    assert str(rows[2]["played_at"]) == "2025-03-14 10:22:05"
    assert rows[5]["played_at"] is None and rows[5]["duration_sec"] is None
    assert rows[6]["played_at"] is None and rows[6]["duration_sec"] is None
    assert rows[7]["song_id"] == "s4" and rows[7]["user_id"] is None
    assert rows[8]["duration_sec"] == -1 and rows[8]["played_at"] is None
    assert rows[11]["duration_sec"] is None and rows[11]["played_at"] is None
    songs = exports.parse_songs_metadata(lines).collect()
    assert [(s["song_id"], s["title"], s["artist"], s["genre"], s["mood"]) for s in songs] == [
        ("n1", "Title, with comma", 'The "Quoted" Band', " Metal", "HAPPY")
    ]
    rejected = sorted((r["file_name"], r["line_no"]) for r in exports.rejected_export_lines(lines).collect())
    assert rejected == [
        ("exports/listening_logs_a.csv", 9),
        ("exports/listening_logs_a.csv", 10),
        ("exports/songs_metadata_a.csv", 3),
        ("exports/songs_metadata_a.csv", 4),
    ]


def test_every_export_line_is_accounted_for(spark, sf001):
    lines = exports.read_csv_exports(spark, sf001)
    total = lines.count()
    logs = exports.parse_listening_logs(lines).count()
    songs = exports.parse_songs_metadata(lines).count()
    rejected = exports.rejected_export_lines(lines).count()
    skipped = duckdb_frame(
        sf001,
        r"""
        WITH l AS (SELECT file_name, line_no,
                          regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END,
                                         '\r$', '') AS t FROM csv_exports),
        h AS (SELECT file_name, t AS header FROM l WHERE line_no = 1)
        SELECT count(*) AS n FROM l JOIN h USING (file_name) WHERE line_no = 1 OR t = '' OR t = header
        """,
    ).iloc[0]["n"]
    assert logs + songs + rejected + skipped == total


def test_merged_catalog_precedence(spark):
    from playstats.plans import partner

    # Made-up catalog and export files.
    tracks = spark.createDataFrame(
        [("k1", "Known", "A", "Pop", "Happy"), ("k1", "Known", "A", "Pop", "Happy")], TRACKS_SCHEMA
    )
    lines = _lines(
        spark,
        {
            "exports/songs_metadata_b.csv": [
                "song_id,title,artist,genre,mood",
                "k1,Other title,B,Rock,Sad",
                "n1,Later copy,C,Jazz,Chill",
            ],
            "exports/songs_metadata_a.csv": [
                "mood,genre,artist,title,song_id",
                "Happy,Indie,D,First copy,n1",
                "Sad,Metal,E,No id,",
            ],
        },
    )
    rows = {r["song_id"]: r for r in partner.merged_catalog(tracks, lines).collect()}
    assert set(rows) == {"k1", "n1"}
    assert (rows["k1"]["title"], rows["k1"]["source"]) == ("Known", "tracks")
    assert (rows["n1"]["title"], rows["n1"]["genre"], rows["n1"]["source"]) == ("First copy", "Indie", "export")
