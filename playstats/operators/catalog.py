"""Catalog lookups.

The catalog holds one row per delivered record, and a record can be delivered
more than once; rows sharing a ``song_id`` are identical. Every analysis uses
the catalog as one row per ``song_id`` so that a repeated record never
multiplies plays.

The catalog grows with the play log (about one song per twenty plays), so it is
never broadcast on a guess: adaptive execution switches the join to a broadcast
when the de-duplicated catalog turns out small at run time, and otherwise keeps
a sort-merge join whose skewed partitions (a hit song) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.sources.tables import PLAY_COLUMNS, TRACK_COLUMNS

ATTRIBUTES = ("title", "artist", "genre", "mood")


def distinct_catalog(tracks: DataFrame, columns: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """One row per ``song_id`` with the requested attribute columns.

    Only the requested columns are read. Records sharing a ``song_id`` are
    identical, so the distinct rows hold each id once. ``distinct`` plans as a
    hash aggregation keyed on the columns (partial before the shuffle), which
    is cheaper than keeping the first record per id.
    """
    return tracks.select("song_id", *columns).distinct()


def enrich(plays: DataFrame, tracks: DataFrame, columns: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Each play with its song's attributes; NULL when the song is unknown.

    A left join on exact ``song_id`` equality, so a NULL, upper-cased or
    space-padded id finds no song and the play is kept with NULL attributes.
    """
    return plays.join(distinct_catalog(tracks, columns), on="song_id", how="left")


def enrich_logs(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every play with title, artist, genre and mood, plays columns first."""
    return enrich(plays, tracks).select(*PLAY_COLUMNS, *ATTRIBUTES)


def attach_song_details(
    rows: DataFrame, tracks: DataFrame, columns: tuple[str, ...], bounded: bool = False
) -> DataFrame:
    """Add catalog attributes to rows keyed by ``song_id`` (NULL when absent).

    With ``bounded=True`` the caller promises ``rows`` is small by construction
    (a top-k list). The catalog is then first cut down with a semi-join against
    the broadcast ids, so only the matching records are de-duplicated and no
    catalog-sized shuffle happens; the cut-down details (one per listed id)
    are then broadcast to the rows.
    """
    if bounded:
        ids = F.broadcast(rows.select("song_id").where(F.col("song_id").isNotNull()).distinct())
        wanted = tracks.join(ids, on="song_id", how="left_semi")
        details = distinct_catalog(wanted, columns)
        return rows.join(F.broadcast(details), on="song_id", how="left")
    return rows.join(distinct_catalog(tracks, columns), on="song_id", how="left")


def catalog_songs(tracks: DataFrame) -> DataFrame:
    """The catalog as one row per song (its distinct records), in the catalog's column order."""
    return tracks.select(*TRACK_COLUMNS).distinct()


def not_in_catalog(rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rows keyed by ``song_id`` whose id matches no catalog record.

    Written as an outer join with a NULL test rather than an anti-join: the
    optimizer pushes anti-joins below aggregations, which would join every
    play with the catalog instead of one aggregated row per song.
    """
    known = tracks.select("song_id").distinct().withColumn("__known", F.lit(True))
    return rows.join(known, on="song_id", how="left").where(F.col("__known").isNull()).drop("__known")
