"""The table generator: sizes, keys, ranges and reproducibility."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playstats.functions.labels import GENRES, MOODS
from playstats.sources.generate import generate_logs, generate_songs, generate_user_preferences

END = dt.datetime(2025, 4, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def generated(spark):
    songs = generate_songs(spark, 2000, seed=7)
    prefs = generate_user_preferences(spark, 300, seed=7)
    logs = generate_logs(songs, prefs, END, n_events=20000, days=30, seed=7)
    return songs, prefs, logs


def test_sizes_and_unique_ids(generated):
    songs, prefs, logs = generated
    assert songs.count() == 2000 and songs.select("song_id").distinct().count() == 2000
    assert prefs.count() == 300 and prefs.select("user_id").distinct().count() == 300
    assert logs.count() == 20000


def test_values_are_in_range(generated):
    songs, prefs, logs = generated
    assert {r["genre"] for r in songs.select("genre").distinct().collect()} <= set(GENRES)
    assert {r["mood"] for r in songs.select("mood").distinct().collect()} <= set(MOODS)
    assert songs.where(F.col("song_id").rlike("^[0-9a-f]{8}$")).count() == 2000
    words = songs.select(F.size(F.split("title", " ")).alias("n")).agg(F.min("n"), F.max("n")).collect()[0]
    assert words[0] >= 1 and words[1] <= 3
    stats = logs.agg(
        F.min("duration_sec"), F.max("duration_sec"), F.min("played_at"), F.max("played_at")
    ).collect()[0]
    assert stats[0] >= 12 and stats[1] <= 300
    assert stats[2] > END - dt.timedelta(days=30) and stats[3] <= END
    favourites = prefs.select(F.size(F.filter("genre_weights", lambda w: w >= 0.6)).alias("n"))
    assert {r["n"] for r in favourites.distinct().collect()} <= {1, 2}
    assert prefs.where(F.size("genre_weights") != len(GENRES)).count() == 0
    assert prefs.where(F.size("mood_weights") != len(MOODS)).count() == 0


def test_plays_refer_to_generated_songs_and_users(generated):
    songs, prefs, logs = generated
    assert logs.join(songs, "song_id", "left_anti").count() == 0
    assert logs.join(prefs, "user_id", "left_anti").count() == 0


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = generate_songs(spark, 500, seed=3).collect()
    b = generate_songs(spark, 500, seed=3, num_partitions=7).collect()
    assert sorted(a) == sorted(b)
    prefs = generate_user_preferences(spark, 50, seed=3)
    songs = generate_songs(spark, 500, seed=3)
    x = generate_logs(songs, prefs, END, n_events=3000, seed=3).collect()
    y = generate_logs(songs.repartition(5), prefs.repartition(3), END, n_events=3000, seed=3).collect()
    assert sorted(x, key=str) == sorted(y, key=str)


def test_preferences_shape_the_log(generated):
    songs, prefs, logs = generated
    # A listener's most weighted genre should be played more than an average genre.
    enriched = logs.join(songs.select("song_id", "genre"), "song_id")
    per_user = enriched.groupBy("user_id", "genre").count()
    top = prefs.select(
        "user_id",
        F.element_at(F.array(*[F.lit(g) for g in GENRES]), F.array_position("genre_weights", F.array_max("genre_weights")).cast("int")).alias("genre"),
    )
    share = per_user.join(top, ["user_id", "genre"]).agg(F.sum("count")).collect()[0][0] / logs.count()
    assert share > 1.0 / len(GENRES)
