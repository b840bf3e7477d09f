"""The input tables and their declared schemas.

``plays`` is the listening log (one row per recorded play, no key),
``tracks`` the song catalog (one row per delivered catalog record, possibly
repeated) and ``csv_exports`` the raw lines of CSV files exported by clients.
``keyed_plays`` and ``keyed_exports`` hold the log's and the exports' records of
plays that carry a key.
Readers select the declared columns in declared order, so the Parquet scan
only ever reads what an analysis uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("played_at", T.TimestampNTZType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TRACKS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("mood", T.StringType()),
    ]
)

CSV_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_KEY = T.StructField("play_id", T.LongType())
KEYED_PLAYS_SCHEMA = T.StructType([_KEY, *PLAYS_SCHEMA])
KEYED_EXPORTS_SCHEMA = T.StructType([_KEY, *PLAYS_SCHEMA[:4], T.StructField("exported_at", T.TimestampNTZType())])

PLAY_COLUMNS = tuple(PLAYS_SCHEMA.fieldNames())
TRACK_COLUMNS = tuple(TRACKS_SCHEMA.fieldNames())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read with the declared schema, so no job is spent inferring it from file footers."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def read_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "plays", PLAYS_SCHEMA)


def read_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "tracks", TRACKS_SCHEMA)


def read_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "csv_exports", CSV_EXPORTS_SCHEMA)


def read_keyed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "keyed_plays", KEYED_PLAYS_SCHEMA)


def read_keyed_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "keyed_exports", KEYED_EXPORTS_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The play log and the catalog, read once and shared by several analyses."""

    plays: DataFrame
    tracks: DataFrame


def read_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(plays=read_plays(spark, tables_dir), tracks=read_tracks(spark, tables_dir))
