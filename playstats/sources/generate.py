"""Reproducible synthetic catalog, listener preferences and play log, at any size.

Produces test and load tables with the shape of real ones: a catalog with
uniform genre and mood, listeners who favour one or two genres and moods, and
plays drawn from those preferences. Everything is a Spark job:

* every random draw is a hash of (seed, tag, row id) scaled to [0, 1), so the
  output depends only on the arguments, never on partitioning or the number of
  executors;
* ids are a one-to-one scramble of the row number into 8 hex digits, so they
  never collide;
* a play's song is found with an equi-join on (genre, mood, position in that
  bucket), using the distributed numbering of the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.columns import ntz
from playstats.functions.labels import GENRES, MOODS
from playstats.operators.ordinal import with_ordinal
from playstats.sources.tables import PLAY_COLUMNS, TRACK_COLUMNS

# Word lists for invented titles and artist names.
TITLE_WORDS = (
    "Amber", "Anchor", "Autumn", "Ballad", "Beacon", "Blossom", "Breeze", "Canyon", "Cascade", "Cinder",
    "Comet", "Coral", "Crystal", "Dawn", "Drift", "Echo", "Ember", "Feather", "Fjord", "Flame",
    "Glacier", "Harbor", "Horizon", "Island", "Lantern", "Meadow", "Mirage", "Mist", "Nebula", "Orbit",
    "Pebble", "Prairie", "Quartz", "Raven", "Ripple", "Saffron", "Shadow", "Signal", "Summit", "Tide",
    "Velvet", "Willow",
)
FIRST_NAMES = (
    "Ada", "Bruno", "Carmen", "Dmitri", "Elena", "Felix", "Greta", "Hugo", "Ines", "Jonas",
    "Kira", "Luca", "Maya", "Nico", "Olga", "Pavel", "Rosa", "Soren", "Talia", "Viktor",
)
LAST_NAMES = (
    "Alvarez", "Berg", "Castillo", "Dubois", "Eriksen", "Fischer", "Garcia", "Haas", "Ivanova", "Jansen",
    "Kowalski", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quinn", "Rossi", "Sato", "Tanaka",
)
BAND_WORDS = (
    "Comet", "Falcon", "Harbor", "Lantern", "Meteor", "Nomad", "Otter", "Pilot", "Rocket", "Satellite",
    "Tiger", "Voyager", "Walrus", "Wolf", "Zephyr",
)

_MASK53 = (1 << 53) - 1
_ID_MULTIPLIER = 2654435761  # odd, so multiplication is one-to-one modulo 2**32


def uniform(seed: int, tag: str, *cols: Column) -> Column:
    """A draw in [0, 1) fixed by (seed, tag, cols)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def pick_index(seed: int, tag: str, n: int | Column, *cols: Column) -> Column:
    """A draw in 0..n-1, uniform."""
    size = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, tag, *cols) * size).cast("long")


def hex_id(index: Column, seed: int, salt: int) -> Column:
    """8 lower-case hex digits, one-to-one in ``index`` for indexes below 2**32."""
    offset = (seed * 7919 + salt * 104729) % (1 << 32)
    scrambled = F.pmod(index * F.lit(_ID_MULTIPLIER) + F.lit(offset), F.lit(1 << 32))
    return F.lpad(F.lower(F.hex(scrambled)), 8, "0")


def _shuffled(words: tuple[str, ...], seed: int, tag: str, row: Column) -> Column:
    keyed = F.transform(
        F.array(*[F.lit(w) for w in words]),
        lambda w, i: F.struct(F.xxhash64(F.lit(seed), F.lit(tag), row, i).alias("k"), w.alias("w")),
    )
    return F.transform(F.array_sort(keyed), lambda x: x["w"])


def _label(labels: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), (index + 1).cast("int"))


def generate_songs(spark: SparkSession, n_songs: int = 5000, seed: int = 42, num_partitions: int | None = None) -> DataFrame:
    """Catalog of ``n_songs``: uniform genre and mood, 1-3 distinct title words, three artist forms."""
    rows = spark.range(0, n_songs, numPartitions=num_partitions) if num_partitions else spark.range(n_songs)
    i = F.col("id")
    words = _shuffled(TITLE_WORDS, seed, "title", i)
    n_words = (pick_index(seed, "title_len", 3, i) + 1).cast("int")
    first = _label(FIRST_NAMES, pick_index(seed, "first", len(FIRST_NAMES), i))
    last = _label(LAST_NAMES, pick_index(seed, "last", len(LAST_NAMES), i))
    band = _label(BAND_WORDS, pick_index(seed, "band", len(BAND_WORDS), i))
    form = pick_index(seed, "artist_form", 3, i)
    artist = (
        F.when(form == 0, first)
        .when(form == 1, F.concat_ws(" ", first, last))
        .otherwise(F.concat(F.lit("The "), band, F.lit("s")))
    )
    return rows.select(
        hex_id(i, seed, 1).alias("song_id"),
        F.array_join(F.slice(words, F.lit(1), n_words), " ").alias("title"),
        artist.alias("artist"),
        _label(GENRES, pick_index(seed, "genre", len(GENRES), i)).alias("genre"),
        _label(MOODS, pick_index(seed, "mood", len(MOODS), i)).alias("mood"),
    ).select(*TRACK_COLUMNS)


def _weights(labels: tuple[str, ...], seed: int, tag: str, row: Column) -> Column:
    """Weights in label order: 1-2 favourites from U(0.6, 0.9), the rest from U(0.1, 0.4)."""
    n = len(labels)
    order = F.transform(
        F.array_sort(
            F.transform(
                F.sequence(F.lit(0), F.lit(n - 1)),
                lambda k: F.struct(F.xxhash64(F.lit(seed), F.lit(tag + "_order"), row, k).alias("h"), k.alias("k")),
            )
        ),
        lambda x: x["k"],
    )
    n_fav = (pick_index(seed, tag + "_count", 2, row) + 1).cast("int")
    favourites = F.slice(order, F.lit(1), n_fav)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda k: F.when(
            F.array_contains(favourites, k), F.lit(0.6) + F.lit(0.3) * uniform(seed, tag + "_w", row, k)
        ).otherwise(F.lit(0.1) + F.lit(0.3) * uniform(seed, tag + "_w", row, k)),
    )


def generate_user_preferences(spark: SparkSession, n_users: int = 1000, seed: int = 42) -> DataFrame:
    """Per listener: index, id, genre weights (label order) and mood weights (label order)."""
    i = F.col("id")
    return spark.range(n_users).select(
        i.alias("user_index"),
        hex_id(i, seed, 2).alias("user_id"),
        _weights(GENRES, seed, "genre", i).alias("genre_weights"),
        _weights(MOODS, seed, "mood", i).alias("mood_weights"),
    )


def _weighted_pick(weights: Column, u: Column) -> Column:
    """0-based index of the first cumulative weight above ``u`` times the total."""
    total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
    cumulative = F.transform(
        weights, lambda x, i: F.aggregate(F.slice(weights, F.lit(1), i + 1), F.lit(0.0), lambda a, y: a + y)
    )
    above = F.transform(cumulative, lambda c: c > u * total)
    return (F.array_position(above, True) - 1).cast("long")


def generate_logs(
    songs: DataFrame,
    prefs: DataFrame,
    end: dt.datetime,
    n_events: int = 100000,
    days: int = 30,
    seed: int = 42,
) -> DataFrame:
    """``n_events`` plays in the ``days`` before ``end``, drawn from the listeners' preferences.

    Per play: a uniform listener; a genre and a mood drawn by that listener's
    weights; a uniform song of that (genre, mood), or of the whole catalog if
    none has it; a uniform time; a length of 120-300 s, cut to 10-90% of it
    one time in five. Plays arrive as they are played (``ingested_at`` equals
    ``played_at``).
    """
    spark = songs.sparkSession
    n_users = prefs.agg(F.count(F.lit(1))).scalar()
    n_songs = songs.agg(F.count(F.lit(1))).scalar()
    i = F.col("id")
    events = spark.range(n_events).select(
        "id",
        pick_index(seed, "user", n_users, i).alias("user_index"),
        uniform(seed, "genre_pick", i).alias("u_genre"),
        uniform(seed, "mood_pick", i).alias("u_mood"),
    )
    chosen = events.join(prefs, on="user_index", how="inner").select(
        "id",
        "user_id",
        _label(GENRES, _weighted_pick(F.col("genre_weights"), F.col("u_genre"))).alias("genre"),
        _label(MOODS, _weighted_pick(F.col("mood_weights"), F.col("u_mood"))).alias("mood"),
    )

    numbered = with_ordinal(songs.select("song_id", "genre", "mood"), ["genre", "mood", "song_id"], name="pos")
    buckets = numbered.groupBy("genre", "mood").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("size"))
    placed = chosen.join(buckets, on=["genre", "mood"], how="left")
    in_bucket = F.col("first_pos") + pick_index(seed, "song", F.col("size"), F.col("id"))
    anywhere = pick_index(seed, "any_song", n_songs, F.col("id")) + 1
    placed = placed.withColumn("pos", F.when(F.col("size").isNotNull(), in_bucket).otherwise(anywhere))
    with_song = placed.join(numbered.select("pos", "song_id"), on="pos", how="inner")

    span = days * 86400
    offset = F.floor(uniform(seed, "time", F.col("id")) * F.lit(span)).cast("int")
    played_at = ntz(end) - F.make_interval(secs=offset)
    full = F.lit(120) + pick_index(seed, "length", 181, F.col("id"))
    cut = uniform(seed, "stopped", F.col("id")) < F.lit(0.2)
    fraction = F.lit(0.1) + F.lit(0.8) * uniform(seed, "fraction", F.col("id"))
    duration = F.when(cut, F.floor(full * fraction)).otherwise(full).cast("int")
    return with_song.select(
        "user_id",
        "song_id",
        played_at.alias("played_at"),
        duration.alias("duration_sec"),
        played_at.alias("ingested_at"),
    ).select(*PLAY_COLUMNS)
