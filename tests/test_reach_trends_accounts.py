"""Hand-worked rows for the rollup, sketches, breakouts, retention, payouts and simultaneous plays. All input is made up."""

import datetime as dt
import re

import pytest

from playstats.plans import accounts, trends
from playstats.session import tasks_for
from playstats.sources.tables import PLAYS_SCHEMA, TRACKS_SCHEMA

DAY = dt.datetime(2025, 3, 3)  # a Monday


def log(spark, rows):
    """Plays from (user, song, days and seconds after ``DAY``, duration)."""
    times = [(u, s, None if d is None else DAY + dt.timedelta(days=d, seconds=sec), n, DAY) for u, s, d, sec, n in rows]
    return spark.createDataFrame(times, PLAYS_SCHEMA)


def catalog(spark, *songs):
    return spark.createDataFrame([(s, s, artist, genre, mood) for s, artist, genre, mood in songs], TRACKS_SCHEMA)


def found(df):
    return {tuple(row) for row in df.collect()}


def test_breakouts_again_after_a_pause_and_not_before_two_weeks(spark):
    def burst(song, day, n):
        return [(f"u{k}", song, day, k, 60) for k in range(n)]

    rows = burst("early", 0, 30) + burst("jump", 20, 10) + burst(" JUMP", 20, 10) + burst("jump", 40, 12)
    rows += burst("slow", 20, 9) + burst("steady", 13, 10) + burst("steady", 20, 29) + burst("grown", 8, 10) + burst("grown", 20, 30)
    days = {(r[0], (r[1] - DAY.date()).days, *r[2:]) for r in trends.song_breakouts(log(spark, rows)).collect()}
    assert days == {
        ("jump", 20, 10, 0), ("jump", 40, 12, 0), ("steady", 13, 10, 0), ("grown", 13, 10, 0), ("grown", 20, 30, 10),
    }


def test_retention_skips_weeks_without_plays(spark):
    rows = [("u", "a", 0, 0, 1), ("u", "a", 0, 0, 1), ("u", "b", 6, 0, 1), ("u", "a", 14, 0, 1), ("v", "a", 1, 0, 1), ("w", "a", 7, 0, 1)]
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=7)
    assert found(trends.listener_retention(log(spark, [*rows, ("x", None, 0, 0, 1), (None, "a", 0, 0, 1)]))) == {
        (first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0),
    }


def test_payouts_share_each_listeners_unit(spark):
    tracks = catalog(spark, ("a", "Ann", None, None), ("b", "Ann & Bo", None, None), ("c", None, None, None))
    rows = [("u", "a", 0, k, 1) for k in range(3)] + [("u", "a", 0, 0, 1), ("u", "b", 1, 0, 1), ("u", "c", 1, 0, 1), ("u", "zz", 1, 0, 1)]
    march = DAY.date().replace(day=1)
    assert found(accounts.artist_payouts(log(spark, [*rows, ("v", "B ", 2, 0, 1)]), tracks)) == {
        (march, "Ann", 0.875 + 0.5, 5, 2), (march, "Bo", 0.125 + 0.5, 2, 2),
    }


def test_simultaneous_plays_touch_overlap_and_cross_midnight(spark):
    late = 86_400 - 10
    rows = [
        ("touch", "a", 0, 0, 60), ("touch", "b", 0, 60, 60), ("touch", "b", 0, 60, 60), ("touch", "c", 0, 90, 0), ("touch", "c", 0, 90, None),
        ("night", "a", 0, late, 3 * 86_400), ("night", "b", 1, 5, 10), ("night", "c", 2, 0, 10), ("night", "d", 2, 5, 10),
        ("same", "a", 0, 7, 5), ("same", "b", 0, 7, 5),
    ]
    assert found(accounts.simultaneous_plays(log(spark, rows))) == {
        ("touch", 1, DAY, 0.0), ("night", 3, DAY + dt.timedelta(days=2, seconds=5), 25.0), ("same", 2, DAY + dt.timedelta(seconds=7), 5.0),
    }


def test_simultaneous_plays_cross_the_week_and_move_their_starts_and_ends_once(spark):
    late = 86_400 - 10
    running = accounts.simultaneous_plays(log(spark, [("w", "a", 6, late, 100), ("w", "b", 7, 5, 10), ("w", "c", 20, 0, 10)]))
    assert found(running) == {("w", 2, DAY + dt.timedelta(days=7, seconds=5), 10.0)}
    plan = running._jdf.queryExecution().sparkPlan().toString() + running._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, at#", plan)


def test_tasks_grow_with_the_rows(spark):
    assert tasks_for(spark.range(1000), 10) == 100


def test_breakouts_are_dealt_by_number_of_songs_and_dates(spark, monkeypatch):
    monkeypatch.setattr(trends, "tasks_for", lambda df, rows: 37)
    breakouts = trends.song_breakouts(log(spark, [("u", "a", 0, 0, 1)]))
    assert ", 37), REPARTITION_BY_NUM" in breakouts._jdf.queryExecution().toString()
