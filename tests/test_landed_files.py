"""Files that land late or under unusual paths, and play logs in plain CSV files. All rows are made up."""

import datetime as dt
import os

from playstats.plans import profiles, recommend, segments, songs
from playstats.sources import csv_files, exports
from playstats.streaming import export_files
from playstats.streaming import plays as live

HEADER = "user_id,song_id,timestamp,duration_sec"


def put(path, text, age_days=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    when = dt.datetime.now().timestamp() - 86400 * age_days
    os.utime(path, (when, when))


def test_old_files_and_odd_paths_are_ingested_once(spark, scratch):
    landing = f"{scratch}/landing zone"
    rows, rejected, checkpoint = (f"{scratch}/{part}" for part in ("rows", "rejected", "checkpoint"))

    def run():
        export_files.start_log_file_ingest(spark, landing, rows, rejected, checkpoint, available_now=True).awaitTermination()

    put(f"{landing}/listening_logs_1.csv", f"{HEADER}\nu1,s1,2025-03-14 10:00:00,5\n")
    run()
    put(f"{landing}/a b/listening_logs_2+%.csv", f"{HEADER}\nu2,s1,2025-03-14 10:00:00,5\n", age_days=9)
    run()
    run()
    got = sorted((r.file_name, r.user_id) for r in export_files.ingested_rows(spark, rows).collect())
    assert got == [("a b/listening_logs_2+%.csv", "u2"), ("listening_logs_1.csv", "u1")]


def test_old_play_files_are_streamed(spark, sf0001, scratch):
    plays = spark.read.parquet(os.path.join(sf0001, "plays.parquet")).limit(10)
    landing, table, checkpoint = (f"{scratch}/{part}" for part in ("landing", "table", "checkpoint"))
    for k in range(2):
        plays.coalesce(1).write.mode("append").parquet(landing)
        new = max((f"{landing}/{name}" for name in os.listdir(landing) if name.endswith(".parquet")), key=os.path.getmtime)
        when = dt.datetime.now().timestamp() - 9 * 86400 * k
        os.utime(new, (when, when))
        live.ingest_plays(live.read_play_stream(spark, landing), table, checkpoint, available_now=True).awaitTermination()
    assert spark.read.parquet(table).count() == 20


def test_four_column_log_files_feed_the_analyses(spark, scratch):
    put(f"{scratch}/logs/a.csv", "timestamp,user_id,duration_sec,song_id\n" + "\n".join([
        "2025-03-30 01:00:00,u1,100,s1", "2025-03-30 12:00:00,u1,200,s1", "2025/03/30 12:00:00,u1,x,s2", "2025-03-29 13:00:00,u2,50,s2",
    ]))
    put(f"{scratch}/songs/a.csv", 'song_id,title,artist,genre,mood\ns1,"One\nmore, time",A,Pop,Sad\ns2,Two,B,Rock,Happy\n')
    plays, tracks = csv_files.read_logs(spark, f"{scratch}/logs"), csv_files.read_songs(spark, f"{scratch}/songs")
    assert sorted(r.title for r in tracks.collect()) == ["One\nmore, time", "Two"]
    assert [r.played_at for r in plays.collect()].count(None) == 1 and {r.ingested_at for r in plays.collect()} == {None}
    favourites = {(r[0], r[1], r[2]) for r in profiles.favorite_genres(plays, tracks).collect()}
    assert favourites == {("u1", "Pop", 2), ("u2", "Rock", 1)}
    assert {r.song_id: r.avg_duration_sec for r in songs.avg_listen_time(plays, tracks).collect()} == {"s1": 150.0, "s2": 50.0}
    assert {r.user_id for r in segments.night_owls(plays).collect()} == {"u1"}


def test_an_ingest_result_outlives_the_next_ingest(spark, sf0001, scratch):
    first = exports.ingest_listening_logs_job(spark, sf0001, scratch)
    n = first.count()
    exports.ingest_listening_logs_job(spark, sf0001, scratch)
    assert first.count() == n > 0


def test_six_analyses_run_on_a_log_read_with_inferred_types(spark, scratch):
    """A log and catalog as scripts write them, made up for the test: ids of digits, other column order, a further column."""
    logs = "timestamp,user_id,song_id,duration_sec,volume\n" + "".join(
        f"2025-03-{27 + k % 4} 0{k % 6}:10:00,0{k % 3},00{k % 4},{60 + k},{k / 2}\n" for k in range(40)
    )
    catalog = "mood,song_id,title,artist,genre\n" + "".join(
        f'{"Sad" if k < 3 else "Happy"},00{k},"title\n{k}",artist,{"Pop" if k % 2 else "Jazz"}\n' for k in range(8)
    )
    for name, content in (("logs", logs), ("songs", catalog)):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/one.csv", "w", encoding="utf-8") as file:
            file.write(content)
    results = {}
    for infer in (False, True):
        plays = csv_files.read_logs(spark, f"{scratch}/logs", infer_schema=infer)
        tracks = csv_files.read_songs(spark, f"{scratch}/songs", infer_schema=True)
        assert tracks.count() == 8 and plays.count() == 40
        analyses = [
            profiles.favorite_genres(plays, tracks), recommend.recommend_songs(plays, tracks), songs.avg_listen_time(plays, tracks),
            songs.top_songs(plays, tracks), segments.night_owls(plays), segments.loyal_users(plays, tracks),
        ]
        results[infer] = [sorted(map(str, analysis.collect())) for analysis in analyses]
        assert all(results[infer])
    assert results[True] == results[False]
    assert dict(plays.dtypes)["volume"] == "double" and plays.first().user_id.startswith("0")
