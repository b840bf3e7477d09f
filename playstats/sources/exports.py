"""Ingest of CSV files exported by clients, held as raw lines in ``csv_exports``.

Two kinds of file: ``exports/listening_logs_*.csv`` (plays from a partner
client, header ``user_id,song_id,timestamp,duration_sec`` in any column order)
and ``exports/songs_metadata_*.csv`` (new catalog songs, header
``song_id,title,artist,genre,mood``).

Per file, line 1 is the header (a leading byte-order mark removed); one
trailing carriage return is removed from every line. Empty lines and later
copies of the header are skipped. Every other line becomes a row or is set
aside with a reason. Columns bind by header name, so a reordered header reads
correctly. Parsing is per line with built-in expressions; the only shuffle is
the join of each line with its file's header (one row per file, broadcast by
adaptive execution when small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.csv_fields import (
    field_by_name,
    split_fields,
    strict_int,
    strict_timestamp,
    strip_bom,
    strip_line_end,
)
from playstats.operators.materialize import materialize
from playstats.session import shared_dir
from playstats.sources.tables import read_csv_exports

LOG_FILES = r"^exports/listening_logs_.*\.csv\z"
SONG_FILES = r"^exports/songs_metadata_.*\.csv\z"
LOG_FIELDS = ("user_id", "song_id", "timestamp", "duration_sec")
SONG_FIELDS = ("song_id", "title", "artist", "genre", "mood")

LOG_ROW_COLUMNS = ("file_name", "line_no", "user_id", "song_id", "played_at", "duration_sec")
SONG_ROW_COLUMNS = ("file_name", "line_no", "song_id", "title", "artist", "genre", "mood")
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")


def content_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """The lines after each header that are neither empty nor a repeated header.

    Adds ``text`` (the cleaned line), ``fields`` (its unquoted fields) and
    ``header`` (its file's header names; NULL if the file has no line 1).
    """
    files = lines.where(F.col("file_name").rlike(file_pattern))
    text = strip_line_end(F.col("line"))
    cleaned = files.withColumn("text", F.when(F.col("line_no") == 1, strip_bom(text)).otherwise(text))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("header_text"), split_fields(F.col("text")).alias("header")
    )
    body = cleaned.where(F.col("line_no") > 1).join(headers, on="file_name", how="left")
    body = body.where((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header_text")))
    return body.withColumn("fields", split_fields(F.col("text")))


def _reason(n_fields: int, extra_check: Column | None = None, extra_reason: str = "") -> Column:
    n = F.size("fields")
    reason = F.when(F.col("header").isNull(), F.lit("file has no header line")).when(
        n != n_fields, F.format_string(f"expected {n_fields} fields, found %d", n)
    )
    if extra_check is not None:
        reason = reason.when(extra_check, F.lit(extra_reason))
    return reason


def classify_listening_logs(lines: DataFrame, file_pattern: str = LOG_FILES) -> DataFrame:
    """Every content line of the log files with its parsed play and a reject reason (NULL if accepted)."""
    body = content_lines(lines, file_pattern)

    def field(name: str) -> Column:
        return field_by_name(F.col("fields"), F.col("header"), name)

    return body.select(
        "file_name",
        "line_no",
        "line",
        field("user_id").alias("user_id"),
        field("song_id").alias("song_id"),
        strict_timestamp(field("timestamp")).alias("played_at"),
        strict_int(field("duration_sec")).alias("duration_sec"),
        _reason(len(LOG_FIELDS)).alias("reason"),
    )


def classify_songs_metadata(lines: DataFrame) -> DataFrame:
    """Every content line of the catalog files with its parsed song and a reject reason."""
    body = content_lines(lines, SONG_FILES)

    def field(name: str) -> Column:
        return field_by_name(F.col("fields"), F.col("header"), name)

    return body.select(
        "file_name",
        "line_no",
        "line",
        *[field(name).alias(name) for name in SONG_FIELDS],
        _reason(len(SONG_FIELDS), field("song_id").isNull(), "empty song_id").alias("reason"),
    )


def accepted(classified: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*columns)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_listening_logs(lines: DataFrame) -> DataFrame:
    """Typed play rows from the exported log files."""
    return accepted(classify_listening_logs(lines), LOG_ROW_COLUMNS)


def parse_songs_metadata(lines: DataFrame) -> DataFrame:
    """Song rows from the exported catalog files."""
    return accepted(classify_songs_metadata(lines), SONG_ROW_COLUMNS)


def rejected_export_lines(lines: DataFrame) -> DataFrame:
    """Every exported line of either kind that gives no row: file_name, line_no, line."""
    logs = rejected(classify_listening_logs(lines))
    songs = rejected(classify_songs_metadata(lines))
    return logs.unionByName(songs).select("file_name", "line_no", "line")


def ingest(classified: DataFrame, columns: tuple[str, ...], out_dir: str) -> DataFrame:
    """Write accepted rows to ``out_dir/rows`` and rejects to ``out_dir/rejected`` (Parquet); return the accepted.

    The classified lines are materialized once, so the lines are parsed a
    single time for both outputs. Both folders are replaced as a whole, while
    the returned rows come from the stored lines and outlive the next ingest.
    """
    done = materialize(classified)
    rows = accepted(done, columns)
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    rejected(done).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return rows


def ingest_listening_logs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the exported log files, write plays and rejects, return the written plays."""
    target = out_dir or shared_dir(spark, "playstats-results", "ingest_listening_logs")
    return ingest(classify_listening_logs(read_csv_exports(spark, tables_dir)), LOG_ROW_COLUMNS, target)


def ingest_songs_metadata_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the exported catalog files, write songs and rejects, return the written songs."""
    target = out_dir or shared_dir(spark, "playstats-results", "ingest_songs_metadata")
    return ingest(classify_songs_metadata(read_csv_exports(spark, tables_dir)), SONG_ROW_COLUMNS, target)


def rejected_export_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_export_lines(read_csv_exports(spark, tables_dir))


# DuckDB oracles. RE2 has no possessive quantifiers, but with these disjoint
# alternatives leftmost-first matching splits fields the same way.
_LINES_SQL = r"""
lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM csv_exports WHERE regexp_full_match(file_name, '{pattern}')),
split AS (
  SELECT *, list_transform(regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
              lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                        THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM lines),
headers AS (SELECT file_name, text AS header_text, fields AS header FROM split WHERE line_no = 1),
body AS (
  SELECT s.*, h.header_text, h.header FROM split s LEFT JOIN headers h USING (file_name)
  WHERE s.line_no > 1 AND s.text <> '' AND s.text IS DISTINCT FROM h.header_text)
"""


def export_lines_sql(pattern: str) -> str:
    """DuckDB CTEs ``lines``, ``split``, ``headers`` and ``body`` for files matching ``pattern``."""
    return _LINES_SQL.replace("{pattern}", pattern)


def _field_sql(name: str) -> str:
    return f"NULLIF(fields[list_position(header, '{name}')], '')"


INGEST_LISTENING_LOGS_SQL = (
    "WITH "
    + _LINES_SQL.replace("{pattern}", r"exports/listening_logs_.*\.csv")
    + r"""
SELECT file_name, line_no, """
    + _field_sql("user_id")
    + " AS user_id, "
    + _field_sql("song_id")
    + " AS song_id,\n"
    + r"""  CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND substring(ts, 18, 2)::INT < 60
       THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS played_at,
  CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS duration_sec
FROM (SELECT *, """
    + _field_sql("timestamp")
    + " AS ts, "
    + _field_sql("duration_sec")
    + """ AS d FROM body)
WHERE header IS NOT NULL AND len(fields) = 4
"""
)

INGEST_SONGS_METADATA_SQL = (
    "WITH "
    + _LINES_SQL.replace("{pattern}", r"exports/songs_metadata_.*\.csv")
    + "\nSELECT file_name, line_no, "
    + ", ".join(f"{_field_sql(n)} AS {n}" for n in SONG_FIELDS)
    + f"\nFROM body WHERE header IS NOT NULL AND len(fields) = 5 AND {_field_sql('song_id')} IS NOT NULL\n"
)

REJECTED_EXPORT_LINES_SQL = (
    "WITH "
    + _LINES_SQL.replace("{pattern}", r"exports/(listening_logs|songs_metadata)_.*\.csv")
    + f"""
SELECT file_name, line_no, line FROM body
WHERE header IS NULL
   OR (file_name LIKE 'exports/listening_logs_%' AND len(fields) <> 4)
   OR (file_name LIKE 'exports/songs_metadata_%' AND (len(fields) <> 5 OR {_field_sql('song_id')} IS NULL))
"""
)
