"""Bringing partner exports into the catalog and the log.

Songs that only arrive through exported ``songs_metadata`` files are unknown to
every analysis until they join the catalog, and plays from exported listening
logs need the same catalog to be analysed. These jobs build on the export
ingest (``sources.exports``):

* ``merged_catalog``: the catalog's songs plus exported songs, one row per id;
* ``partner_plays_enriched``: exported plays with the merged catalog's details;
* ``export_ingest_report``: per exported file, how its lines were handled;
* ``combined_favorite_genres``: favourite genres over the log and the
  partner plays together;
* ``combined_night_owls``: night owls over the log and the partner plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.sources.exports import (
    INGEST_LISTENING_LOGS_SQL,
    INGEST_SONGS_METADATA_SQL,
    LOG_FILES,
    REJECTED_EXPORT_LINES_SQL,
    SONG_FILES,
    classify_listening_logs,
    classify_songs_metadata,
    export_lines_sql,
    parse_listening_logs,
    parse_songs_metadata,
)
from playstats.operators.ranking import keep_top_ties
from playstats.plans.segments import night_owls
from playstats.sources.tables import TRACK_COLUMNS

_DETAILS = ("title", "artist", "genre", "mood")


def merged_catalog(tracks: DataFrame, export_lines: DataFrame) -> DataFrame:
    """One row per song id from the catalog and the exported catalog files.

    A catalog record wins over an exported one; among exported records of one
    id the earliest line (by file name, then line number) wins. The choice is a
    ``min_by`` aggregation per id, so it is partially aggregated before the
    shuffle and no id's records are gathered in one place.
    """
    catalog = tracks.select(*TRACK_COLUMNS).distinct().select(
        *TRACK_COLUMNS, F.lit("tracks").alias("source"), F.lit(0).alias("rank"), F.lit("").alias("file_name"),
        F.lit(0).cast("long").alias("line_no"),
    )
    exported = parse_songs_metadata(export_lines).select(
        *TRACK_COLUMNS, F.lit("export").alias("source"), F.lit(1).alias("rank"), "file_name", "line_no"
    )
    both = catalog.unionByName(exported)
    order = F.struct("rank", "file_name", "line_no", *_DETAILS)
    chosen = both.groupBy("song_id").agg(F.min_by(F.struct(*_DETAILS, "source"), order).alias("c"))
    return chosen.select("song_id", *[F.col(f"c.{c}").alias(c) for c in _DETAILS], F.col("c.source").alias("source"))


def partner_plays_enriched(tracks: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Plays from exported log files with title, artist, genre and mood; NULL for unknown songs."""
    plays = parse_listening_logs(export_lines)
    details = merged_catalog(tracks, export_lines).select("song_id", *_DETAILS)
    return plays.join(details, on="song_id", how="left").select(
        "file_name", "line_no", "user_id", "song_id", "played_at", "duration_sec", *_DETAILS
    )


def export_ingest_report(export_lines: DataFrame) -> DataFrame:
    """Per exported file: kind, all lines, accepted rows, skipped lines and rejected lines."""
    kinds = (
        F.when(F.col("file_name").rlike(LOG_FILES), F.lit("listening_logs"))
        .when(F.col("file_name").rlike(SONG_FILES), F.lit("songs_metadata"))
    )
    lines = export_lines.withColumn("kind", kinds).where(F.col("kind").isNotNull())
    per_file = lines.groupBy("file_name", "kind").agg(F.count(F.lit(1)).alias("total_lines"))
    handled = (
        classify_listening_logs(export_lines)
        .select("file_name", "reason")
        .unionByName(classify_songs_metadata(export_lines).select("file_name", "reason"))
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
    )
    joined = per_file.join(handled, on="file_name", how="left")
    accepted = F.coalesce(F.col("accepted"), F.lit(0))
    rejected = F.coalesce(F.col("rejected"), F.lit(0))
    return joined.select(
        "file_name",
        "kind",
        "total_lines",
        accepted.alias("accepted"),
        (F.col("total_lines") - accepted - rejected).alias("skipped"),
        rejected.alias("rejected"),
    )


def combined_favorite_genres(plays: DataFrame, tracks: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Each listener's most played genre(s) over plays and partner plays, ties kept.

    Genres come from the merged catalog, so songs known only from exports
    count under their genre. As in the log's own favourite genres, a NULL
    listener is one listener and a NULL genre one genre.
    """
    partner_plays = parse_listening_logs(export_lines).select("user_id", "song_id")
    both = plays.select("user_id", "song_id").unionByName(partner_plays)
    genres = merged_catalog(tracks, export_lines).select("song_id", "genre")
    counts = both.join(genres, on="song_id", how="left").groupBy("user_id", "genre").agg(
        F.count("*").alias("play_count")
    )
    best = keep_top_ties(counts, ["user_id"], [F.col("play_count").desc()])
    return best.select("user_id", F.col("genre").alias("favorite_genre"), "play_count")


def combined_night_owls(plays: DataFrame, export_lines: DataFrame, min_ratio: float = 0.3) -> DataFrame:
    """Night owls over plays and partner plays together, highest ratio first.

    Partner plays count like plays: a play with a time between 00:00:00 and
    04:59:59 is a night play, one without a time counts in the total only.
    """
    partner_plays = parse_listening_logs(export_lines).select("user_id", "song_id", "played_at")
    both = plays.select("user_id", "song_id", "played_at").unionByName(partner_plays)
    return night_owls(both, min_ratio)


MERGED_CATALOG_SQL = f"""
WITH {export_lines_sql(r"exports/songs_metadata_.*\.csv")},
exported AS (
  SELECT NULLIF(fields[list_position(header, 'song_id')], '') AS song_id,
         NULLIF(fields[list_position(header, 'title')], '') AS title,
         NULLIF(fields[list_position(header, 'artist')], '') AS artist,
         NULLIF(fields[list_position(header, 'genre')], '') AS genre,
         NULLIF(fields[list_position(header, 'mood')], '') AS mood,
         'export' AS source, 1 AS rnk, file_name, line_no
  FROM body WHERE header IS NOT NULL AND len(fields) = 5
    AND NULLIF(fields[list_position(header, 'song_id')], '') IS NOT NULL),
allrows AS (
  SELECT song_id, title, artist, genre, mood, 'tracks' AS source, 0 AS rnk, '' AS file_name, 0::BIGINT AS line_no
  FROM (SELECT DISTINCT * FROM tracks)
  UNION ALL SELECT * FROM exported)
SELECT song_id, title, artist, genre, mood, source FROM allrows
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY rnk, file_name, line_no, title, artist, genre, mood) = 1
"""

PARTNER_PLAYS_ENRICHED_SQL = f"""
SELECT p.file_name, p.line_no, p.user_id, p.song_id, p.played_at, p.duration_sec,
       c.title, c.artist, c.genre, c.mood
FROM ({INGEST_LISTENING_LOGS_SQL}) p
LEFT JOIN ({MERGED_CATALOG_SQL}) c ON p.song_id = c.song_id
"""

EXPORT_INGEST_REPORT_SQL = f"""
WITH files AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(file_name, 'exports/listening_logs_.*\\.csv') THEN 'listening_logs'
              WHEN regexp_full_match(file_name, 'exports/songs_metadata_.*\\.csv') THEN 'songs_metadata' END AS kind,
         count(*)::BIGINT AS total_lines
  FROM csv_exports GROUP BY file_name),
acc AS (
  SELECT file_name, count(*) AS n FROM ({INGEST_LISTENING_LOGS_SQL}) GROUP BY file_name
  UNION ALL
  SELECT file_name, count(*) AS n FROM ({INGEST_SONGS_METADATA_SQL}) GROUP BY file_name),
rej AS (SELECT file_name, count(*) AS n FROM ({REJECTED_EXPORT_LINES_SQL}) GROUP BY file_name)
SELECT f.file_name, f.kind, f.total_lines,
       coalesce((SELECT sum(n) FROM acc WHERE acc.file_name = f.file_name), 0)::BIGINT AS accepted,
       (f.total_lines - coalesce((SELECT sum(n) FROM acc WHERE acc.file_name = f.file_name), 0)
                      - coalesce((SELECT sum(n) FROM rej WHERE rej.file_name = f.file_name), 0))::BIGINT AS skipped,
       coalesce((SELECT sum(n) FROM rej WHERE rej.file_name = f.file_name), 0)::BIGINT AS rejected
FROM files f WHERE f.kind IS NOT NULL
"""

COMBINED_FAVORITE_GENRES_SQL = f"""
WITH both_plays AS (
  SELECT user_id, song_id FROM plays
  UNION ALL SELECT user_id, song_id FROM ({INGEST_LISTENING_LOGS_SQL})),
genres AS (SELECT song_id, genre FROM ({MERGED_CATALOG_SQL})),
counts AS (
  SELECT b.user_id, g.genre, count(*)::BIGINT AS play_count
  FROM both_plays b LEFT JOIN genres g ON b.song_id = g.song_id
  GROUP BY b.user_id, g.genre)
SELECT user_id, genre AS favorite_genre, play_count FROM counts
QUALIFY play_count = max(play_count) OVER (PARTITION BY user_id)
"""

COMBINED_NIGHT_OWLS_SQL = f"""
WITH both_plays AS (
  SELECT user_id, played_at FROM plays
  UNION ALL SELECT user_id, played_at FROM ({INGEST_LISTENING_LOGS_SQL}))
SELECT user_id, night_plays, total_plays, night_plays::DOUBLE / total_plays AS night_play_ratio
FROM (SELECT user_id, (count(*) FILTER (WHERE hour(played_at) < 5))::BIGINT AS night_plays,
             count(*)::BIGINT AS total_plays
      FROM both_plays WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE night_plays::DOUBLE / total_plays > 0.3
ORDER BY night_play_ratio DESC, user_id
"""
