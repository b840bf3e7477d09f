"""Edge cases on a small hand-made catalog and log.

The songs and plays below are made up for these tests. They cover tied
favourite genres, both edges of the week and of the night, NULL time and
duration, an unknown song, shares of exactly 0.3 and every fallback tier.
"""

import datetime as dt

import pytest

from playstats.plans import profiles, recommend, segments, songs
from playstats.sources.tables import PLAYS_SCHEMA, TRACKS_SCHEMA

SONGS = [
    ("s1", "Love", "Emma", "Pop", "Happy"),
    ("s2", "Sky Dance", "Neon Owls", "Rock", "Happy"),
    ("s3", "Joy", "Jack Lee", "Jazz", "Happy"),
    ("s4", "Sun", "Emma", "Pop", "Happy"),
    ("s5", "Pain", "Neon Owls", "Rock", "Sad"),
    ("s6", "Night", "Jack Lee", "Jazz", "Sad"),
    ("s7", "Ocean", "Mia", "R&B", "Chill"),
]

# (user, song, played_at, duration, copies)
PLAYS = [
    ("u1", "s5", "2025-03-25 23:59:59", 200, 1),
    ("u1", "s5", "2025-03-26 00:00:00", 100, 1),
    ("u1", "s1", "2025-03-27 04:59:59", 150, 1),
    ("u2", "s1", "2025-03-28 05:00:00", 120, 1),
    ("u2", "s2", "2025-04-01 23:59:59", 180, 1),
    ("u3", "s1", "2025-03-10 12:00:00", 210, 1),
    ("u3", "s2", "2025-03-10 12:00:00", 210, 1),
    ("u3", "s3", "2025-03-10 12:00:00", 210, 1),
    ("u3", "s4", "2025-03-10 12:00:00", 210, 1),
    ("u3", "s5", "2025-03-10 12:00:00", 210, 1),
    ("u3", "s6", "2025-03-10 12:00:00", 210, 1),
    ("u4", "sX", "2025-04-09 10:00:00", 30, 2),
    ("u4", "s4", "2025-03-11 10:00:00", 130, 1),
    ("u5", "s6", "2025-03-12 02:00:00", 240, 3),
    ("u5", "s4", "2025-03-12 14:00:00", 300, 7),
    ("u6", "s2", None, None, 1),
    ("u6", "s3", "2025-03-30 13:00:00", 90, 1),
    ("u6", "s6", "2025-03-30 01:00:00", 60, 1),
]


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def make_plays(spark, rows=PLAYS):
    out = []
    for user, song, played, duration, copies in rows:
        t = _ts(played)
        ingested = t + dt.timedelta(minutes=1) if t else dt.datetime(2025, 4, 2)
        out.extend([(user, song, t, duration, ingested)] * copies)
    return spark.createDataFrame(out, PLAYS_SCHEMA)


def make_tracks(spark, rows=SONGS):
    return spark.createDataFrame(rows, TRACKS_SCHEMA)


@pytest.fixture()
def plays(spark):
    return make_plays(spark)


@pytest.fixture()
def tracks(spark):
    return make_tracks(spark)


def _set(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda row: [(v is None, v) for v in row])


def _recs(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["user_id"], []).append(r["song_id"])
    return {u: sorted(v) for u, v in out.items()}


def test_favorite_genres_keep_ties_and_null_genre(plays, tracks):
    got = {(r["user_id"], r["favorite_genre"], r["play_count"]) for r in profiles.favorite_genres(plays, tracks).collect()}
    assert got == {
        ("u1", "Rock", 2),
        ("u2", "Pop", 1),
        ("u2", "Rock", 1),
        ("u3", "Jazz", 2),
        ("u3", "Pop", 2),
        ("u3", "Rock", 2),
        ("u4", None, 2),
        ("u5", "Pop", 7),
        ("u6", "Jazz", 2),
    }


def test_avg_listen_time_skips_null_durations(plays, tracks):
    rows = {r["song_id"]: (r["avg_duration_sec"], r["play_count"]) for r in songs.avg_listen_time(plays, tracks).collect()}
    assert rows["s4"] == (pytest.approx(2440 / 9), 9)
    assert rows["s6"] == (pytest.approx(198.0), 5)
    assert rows["s2"] == (pytest.approx(195.0), 3)
    assert rows["sX"] == (pytest.approx(30.0), 2)
    ordered = [r["song_id"] for r in songs.avg_listen_time(plays, tracks).collect()]
    assert ordered[:2] == ["s4", "s6"]


def test_top_songs_open_and_bounded_week(plays, tracks):
    open_week = [(r["song_id"], r["play_count"]) for r in songs.top_songs(plays, tracks).collect()]
    assert open_week == [("s1", 2), ("sX", 2), ("s2", 1), ("s3", 1), ("s5", 1), ("s6", 1)]
    bounded = [r["song_id"] for r in songs.top_songs(plays, tracks, bounded=True).collect()]
    assert "sX" not in bounded


def test_sad_listeners_and_their_fallbacks(spark, plays, tracks):
    assert _set(recommend.mood_listeners(plays, tracks), "user_id") == [("u1",), ("u3",), ("u6",)]
    assert _set(recommend.mood_listeners(plays, tracks, min_share=0.9), "user_id") == [("u1",), ("u3",), ("u6",)]
    no_sad = make_tracks(spark, [(s, t, a, g, "Chill" if m == "Sad" else m) for s, t, a, g, m in SONGS])
    assert _set(recommend.mood_listeners(plays, no_sad), "user_id") == [("u1",), ("u2",), ("u3",)]


def test_recommendations_by_tier(spark, plays, tracks):
    assert _recs(recommend.recommend_songs(plays, tracks)) == {
        "u1": ["s2", "s3", "s4"],
        "u3": ["s7"],
        "u6": ["s1", "s4"],
    }


def test_recommendations_when_nobody_plays_sad(spark, plays):
    no_sad = make_tracks(spark, [(s, t, a, g, "Chill" if m == "Sad" else m) for s, t, a, g, m in SONGS])
    assert _recs(recommend.recommend_songs(plays, no_sad)) == {
        "u1": ["s2", "s3", "s4"],
        "u2": ["s3", "s4"],
        "u3": ["s7"],
    }


def test_recommendations_when_no_song_is_happy(spark, plays):
    no_happy = make_tracks(spark, [(s, t, a, g, "Chill" if m == "Happy" else m) for s, t, a, g, m in SONGS])
    assert _recs(recommend.recommend_songs(plays, no_happy)) == {
        "u1": ["s2", "s3", "s4"],
        "u3": ["s7"],
        "u6": ["s1", "s4", "s5"],
    }


def test_recommendations_when_whole_catalog_heard(spark, plays):
    without_s7 = make_tracks(spark, SONGS[:-1])
    recs = _recs(recommend.recommend_songs(plays, without_s7))
    assert recs["u3"] == ["s1", "s2", "s3"]


def test_null_song_in_history_changes_nothing(spark, tracks):
    with_null = make_plays(spark, PLAYS + [("u1", None, "2025-03-20 10:00:00", 10, 1)])
    assert _recs(recommend.recommend_songs(with_null, tracks))["u1"] == ["s2", "s3", "s4"]


def test_loyalty_threshold_and_fallback(plays, tracks):
    scores = segments.loyalty_scores(plays, tracks)
    assert scores.count() == 9
    t = segments.loyalty_threshold(scores).collect()[0]
    assert t["median_loyalty"] == pytest.approx(0.5)
    assert t["threshold"] == pytest.approx(0.55)
    assert segments.loyal_users(plays, tracks).count() == 9
    main_branch = _set(segments.loyal_users(plays, tracks, min_rows=4), "user_id")
    assert main_branch == [("u1",), ("u4",), ("u5",), ("u6",)]


def test_lower_median_is_a_data_value(spark):
    scores = spark.createDataFrame(
        [("a", "g", 0.1), ("b", "g", 0.2), ("c", "g", 0.3), ("d", "g", 0.4)],
        "user_id string, favorite_genre string, loyalty_score double",
    )
    assert segments.loyalty_threshold(scores).collect()[0]["median_loyalty"] == pytest.approx(0.2)


def test_night_owls_exclude_exact_share(plays):
    got = [(r["user_id"], r["night_plays"], r["total_plays"]) for r in segments.night_owls(plays).collect()]
    assert got == [("u1", 2, 3), ("u6", 1, 3)]


def test_null_listener_counts_only_where_users_may_be_null(spark, tracks):
    with_null = make_plays(spark, PLAYS + [(None, "s1", "2025-03-20 01:00:00", 10, 1)])
    assert None in [r["user_id"] for r in profiles.favorite_genres(with_null, tracks).collect()]
    assert None not in [r["user_id"] for r in segments.loyalty_scores(with_null, tracks).collect()]
    assert None not in [r["user_id"] for r in segments.night_play_ratios(with_null).collect()]


def test_no_plays_give_no_rows(spark, tracks):
    empty = spark.createDataFrame([], PLAYS_SCHEMA)
    assert profiles.favorite_genres(empty, tracks).count() == 0
    assert songs.avg_listen_time(empty, tracks).count() == 0
    assert songs.top_songs(empty, tracks).count() == 0
    assert recommend.recommend_songs(empty, tracks).count() == 0
    assert segments.loyal_users(empty, tracks).count() == 0
    assert segments.night_owls(empty).count() == 0


def test_repartitioning_does_not_change_results(plays, tracks):
    a = _set(profiles.favorite_genres(plays, tracks), "user_id", "favorite_genre", "play_count")
    b = _set(profiles.favorite_genres(plays.repartition(7), tracks.repartition(3)), "user_id", "favorite_genre", "play_count")
    assert a == b


def test_plans_use_no_python_udfs(plays, tracks):
    plan = recommend.recommend_songs(plays, tracks)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_listening_profile_by_hand(plays, tracks):
    got = {
        r["user_id"]: (r["total_plays"], r["night_plays"], r["night_play_ratio"], r["sad_share"], r["happy_share"], r["loyalty_score"])
        for r in profiles.listening_profile(plays, tracks).collect()
    }
    expected = {
        "u1": (3, 2, 2 / 3, 2 / 3, 1 / 3, 2 / 3),
        "u2": (2, 0, 0.0, 0.0, 1.0, 0.5),
        "u3": (6, 0, 0.0, 2 / 6, 4 / 6, 2 / 6),
        "u4": (3, 0, 0.0, 0.0, 1 / 3, 2 / 3),
        "u5": (10, 3, 0.3, 0.3, 0.7, 0.7),
        "u6": (3, 1, 1 / 3, 1 / 3, 2 / 3, 2 / 3),
    }
    assert set(got) == set(expected)
    for user, values in expected.items():
        assert got[user][:2] == values[:2], user
        assert got[user][2:] == pytest.approx(values[2:]), user
