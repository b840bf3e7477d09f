import datetime as dt
import os
from collections import Counter

import pytest

from playstats.plans import running_counts
from playstats.plans.running_counts import RunningCounts
from playstats.sources.tables import PLAYS_SCHEMA, TRACKS_SCHEMA

DAYS = [dt.date(2025, 3, day) for day in (3, 4, 5)]


@pytest.fixture()
def tables(spark):
    """Three days of made-up arrivals with a repeated row, unknown songs and missing values."""
    def row(user, song, hour, day):
        at = None if hour is None else dt.datetime(2025, 3, 3, hour)
        return user, song, at, 60, dt.datetime.combine(DAYS[day], dt.time(23, 59, 59, 999999) if hour else dt.time())

    rows = [
        row("u", "a", 3, 0), row("u", "a", 3, 0), row("u", "b", 9, 0), row(None, "a", 4, 0),
        row("u", "a", 3, 1), row("v", "zz", None, 1), row("v", None, 5, 1), row("u", "b", 0, 2),
    ]
    songs = [("a", "A", "x", "Pop", "Sad")] * 2 + [("b", "B", "x", None, "Happy")]
    return spark.createDataFrame(rows, PLAYS_SCHEMA), spark.createDataFrame(songs, TRACKS_SCHEMA)


EXPECTED = {
    DAYS[0]: Counter({("u", "Pop", 2, 2, 2): 1, ("u", None, 1, 0, 0): 1, (None, "Pop", 1, 1, 1): 1}),
    DAYS[2]: Counter({("u", "Pop", 3, 3, 3): 1, ("u", None, 2, 1, 0): 1, (None, "Pop", 1, 1, 1): 1, ("v", None, 2, 0, 0): 1}),
}


def test_days_are_added_once_in_any_order(spark, tables, scratch):
    counts = RunningCounts(spark, scratch)
    assert counts.read().count() == 0 and counts.days() == set()
    assert [counts.add(*tables, day) for day in (DAYS[2], DAYS[0], DAYS[2], DAYS[1])] == [True, True, False, True]
    assert Counter(tuple(r) for r in counts.read().collect()) == EXPECTED[DAYS[2]]
    assert RunningCounts(spark, scratch).add_new_days(*tables) == []


def test_counts_stay_readable_while_a_day_is_added_and_after_a_stop(spark, tables, scratch):
    counts = RunningCounts(spark, scratch)
    counts.add(*tables, DAYS[0])
    before = counts.read()
    # A write that stopped halfway leaves part files and no mark of success.
    tables[0].write.parquet(f"{scratch}/b")
    os.unlink(f"{scratch}/b/_SUCCESS")
    assert Counter(tuple(r) for r in counts.read().collect()) == EXPECTED[DAYS[0]]
    counts.add(*tables, DAYS[1])
    assert Counter(tuple(r) for r in before.collect()) == EXPECTED[DAYS[0]]
    counts.add(*tables, DAYS[2])
    assert Counter(tuple(r) for r in counts.read().collect()) == EXPECTED[DAYS[2]]
    assert len(os.listdir(scratch)) == 2


def test_new_days_meet_the_catalog_once_and_are_added_one_by_one(spark, tables, scratch, monkeypatch):
    joined = []

    def enrich(*args, enrich=running_counts.enrich):
        joined.append(args)
        return enrich(*args)

    monkeypatch.setattr(running_counts, "enrich", enrich)
    counts = RunningCounts(spark, scratch)
    assert counts.add_new_days(*tables) == DAYS and len(joined) == 1
    assert Counter(tuple(r) for r in counts.read().collect()) == EXPECTED[DAYS[2]]
    assert len(os.listdir(scratch)) == 2
