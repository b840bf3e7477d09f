"""Taste segments, recommendations from similar listeners, and the analyses over exported CSV files."""

import numpy as np

from playstats.operators.materialize import materialize
from playstats.operators.ranking import top_n_per_group
from playstats.plans import jobs, taste
from playstats.sources.exports import parse_listening_logs
from playstats.sources.tables import read_csv_exports, read_tables


def test_segments_are_tight_and_all_used(spark, sf001):
    t = read_tables(spark, sf001)
    segmented = taste.segment_listeners(materialize(taste.taste_profiles(t.plays, t.tracks))).toPandas()
    profiles, segment = segmented[list(taste.SHARES)].to_numpy(), segmented["segment"].to_numpy()
    assert set(segment) == set(range(8))
    means = np.array([profiles[segment == s].mean(axis=0) for s in range(8)])
    distances = ((profiles[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(len(segment)), segment]
    assert (distances.min(axis=1) < own - 1e-12).mean() <= 0.02
    assert own.sum() <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_every_different_profile_gets_a_segment_when_there_are_eight(spark):
    rows = [(f"u{i}", *[float(i % 8 == k) for k in range(len(taste.SHARES))]) for i in range(40)]
    profiles = spark.createDataFrame(rows, ["user_id", *taste.SHARES])
    found = {(int(r.user_id[1:]) % 8, r.segment) for r in taste.segment_listeners(profiles).collect()}
    assert len(found) == 8 and {segment for _, segment in found} == set(range(8))
    assert taste.segment_listeners(profiles.limit(0)).count() == 0


def test_best_unheard_songs_match_brute_force(spark):
    songs = [f"s{i:02d}" for i in range(15)]
    groups = {"a": 0, "b": 0, "c": 1, "d": 1}
    heard = {"a": songs[:3] + songs[5:7], "b": [], "c": songs[10:], "d": songs[:12]}
    order = {0: songs, 1: songs[::-1]}
    ranking = [(g, s, 1.0 / (i + 1), g * len(songs) + i + 1) for g, ranked in order.items() for i, s in enumerate(ranked)]
    result = taste.best_unheard(
        spark.createDataFrame(list(groups.items()), "user_id string, segment int"),
        spark.createDataFrame([(u, s) for u, own in heard.items() for s in own], "user_id string, song_id string"),
        spark.createDataFrame(ranking, "segment int, song_id string, score double, pos long"),
        5,
    )
    got = sorted((r.user_id, r.position, r.song_id) for r in result.collect())
    want = [
        (u, i + 1, s) for u, g in groups.items() for i, s in enumerate([s for s in order[g] if s not in heard[u]][:5])
    ]
    assert got == sorted(want)


def test_songs_heard_far_down_give_no_candidates(spark, monkeypatch):
    seen = []

    def counted(unheard, *args, **options):
        seen.append(unheard.count())
        return top_n_per_group(unheard, *args, **options)

    monkeypatch.setattr(taste, "top_n_per_group", counted)
    ranking = spark.createDataFrame([(0, f"s{i}", 1 / i, i) for i in range(1, 601)], "segment int, song_id string, score double, pos long")
    heard = spark.createDataFrame([("u", f"s{i}") for i in range(2, 601, 2)], "user_id string, song_id string")
    result = taste.best_unheard(spark.createDataFrame([("u", 0)], "user_id string, segment int"), heard, ranking, 5)
    assert [r.song_id for r in result.orderBy("position").collect()] == ["s1", "s3", "s5", "s7", "s9"]
    assert seen[0] <= 20


def test_recommendations_are_played_about_as_often_as_the_most_played_songs(spark, sf001):
    t = read_tables(spark, sf001)
    recommended, report = taste.taste_recommendations(t.plays, t.tracks)
    rows = recommended.toPandas()
    assert not rows.duplicated(["user_id", "song_id"]).any()
    assert (rows.groupby("user_id")["position"].max() == 10).all()
    assert (rows.sort_values(["user_id", "position"]).groupby("user_id")["score"].diff().fillna(0) <= 0).all()
    shares = {r.method: r.share for r in report.collect()}
    assert shares["similar listeners"] >= 0.5 * shares["most played"] > 0


def test_csv_run_covers_each_listener_and_song_of_the_exports(spark, sf001, scratch):
    rows = jobs.csv_analysis_run(spark, sf001, scratch).toPandas()
    plays = parse_listening_logs(read_csv_exports(spark, sf001)).toPandas()
    by_name = rows.groupby("analysis")
    assert set(by_name.groups) <= set(jobs.PUBLISHED)
    assert set(by_name.get_group("user_favorite_genres")["user_id"].dropna()) == set(plays["user_id"].dropna())
    times = by_name.get_group("avg_listen_time_per_song").dropna(subset="song_id").set_index("song_id")["value"]
    want = plays.dropna(subset="song_id").groupby("song_id")["duration_sec"].mean()
    assert times.sort_index().round(6).equals(want.sort_index().rename("value").astype(float).round(6))
    assert by_name.get_group("happy_recommendations")["value"].isna().all()
