"""Runnable jobs: each analysis over a folder of Parquet tables.

Every function takes ``(spark, tables_dir)``, reads ``plays``, ``tracks`` or
``csv_exports`` from ``tables_dir`` and returns the analysis result as a
DataFrame. The six published analyses also write their result as headered CSV
under the session's shared output folder (see ``result_dir``), replacing any
earlier output, and return the rows they wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.columns import is_night, ratio
from playstats.operators.catalog import enrich
from playstats.operators.catalog import enrich_logs as _enrich_logs
from playstats.operators.materialize import materialize
from playstats.plans import (
    accounts,
    listening_times,
    partner,
    play_log,
    play_matching,
    profiles,
    quality,
    reach,
    recommend,
    running_counts,
    segments,
    song_relations,
    songs,
    taste,
    trends,
)
from playstats.session import shared_dir
from playstats.sources.csv_files import write_csv
from playstats.sources.exports import parse_listening_logs
from playstats.sources.tables import (
    TRACK_COLUMNS,
    Tables,
    read_csv_exports,
    read_keyed_exports,
    read_keyed_plays,
    read_plays,
    read_tables,
    read_tracks,
)

RESULTS_FOLDER = "playstats-results"


def result_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Output folder of one analysis: ``<root>/<name>``, root defaulting to shared storage."""
    base = root or shared_dir(spark, RESULTS_FOLDER)
    return f"{base.rstrip('/')}/{name}"


def _publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    single_file: bool = False,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute ``df`` once, write it as headered CSV at ``path`` and return the same rows.

    The result is checkpointed first, so the CSV and the returned DataFrame
    are the same computation and the returned rows keep their exact types.
    """
    done = materialize(df)
    write_csv(done, path, single_file=single_file, sort_by=order)
    return done.orderBy(*order) if order else done


# --- the six published analyses -------------------------------------------------

def _by_plays():
    return [F.col("play_count").desc(), F.col("song_id").asc_nulls_last()]


def _by_night_ratio():
    return [F.col("night_play_ratio").desc(), F.col("user_id").asc()]


def favorite_genres_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return profiles.favorite_genres(t.plays, t.tracks)


def avg_listen_time_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return songs.avg_listen_time(t.plays, t.tracks)


def top_songs_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return songs.top_songs(t.plays, t.tracks)


def recommendations_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return recommend.recommend_songs(t.plays, t.tracks)


def loyalty_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segments.loyal_users(t.plays, t.tracks)


def night_owls_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.night_owls(read_plays(spark, tables_dir))


# name -> (analysis of the tables, single file, order of the written rows)
PUBLISHED: dict[str, tuple[Callable[[Tables], DataFrame], bool, Callable[[], list[Column]] | None]] = {
    "user_favorite_genres": (lambda t: profiles.favorite_genres(t.plays, t.tracks), False, None),
    "avg_listen_time_per_song": (lambda t: songs.avg_listen_time(t.plays, t.tracks), False, _by_plays),
    "top_songs_this_week": (lambda t: songs.top_songs(t.plays, t.tracks), False, _by_plays),
    "happy_recommendations": (lambda t: recommend.recommend_songs(t.plays, t.tracks), True, None),
    "genre_loyalty_scores": (lambda t: segments.loyal_users(t.plays, t.tracks), True, None),
    "night_owl_users": (lambda t: segments.night_owls(t.plays), False, _by_night_ratio),
}


def publish_tables(
    spark: SparkSession,
    tables: Tables,
    name: str,
    output_root: str | None = None,
    analysis: Callable[[Tables], DataFrame] | None = None,
) -> DataFrame:
    """Run one published analysis on ``tables``, write it under ``output_root`` and return its rows.

    ``analysis`` replaces the registered one, for callers that computed a
    shared intermediate result first.
    """
    registered, single_file, order = PUBLISHED[name]
    path = result_dir(spark, name, output_root)
    return _publish(spark, (analysis or registered)(tables), path, single_file, order() if order else None)


def publish(spark: SparkSession, tables_dir: str, name: str, output_root: str | None = None) -> DataFrame:
    """Run one published analysis over ``tables_dir``, write it and return its rows."""
    return publish_tables(spark, read_tables(spark, tables_dir), name, output_root)


def user_favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir, "user_favorite_genres")


def avg_listen_time_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir, "avg_listen_time_per_song")


def top_songs_this_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir, "top_songs_this_week")


def happy_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir, "happy_recommendations")


def genre_loyalty_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir, "genre_loyalty_scores")


def night_owl_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir, "night_owl_users")


def analysis_batch_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write all six published analyses under one root and report their row counts.

    The tables are read once, so their file listing is fixed and all six
    analyses see the same snapshot even if files arrive meanwhile. Each folder
    is replaced as a whole by Spark's committed overwrite, so a run stopped
    anywhere and started again ends with the same six folders as one
    uninterrupted run. The counts are those of the written results.
    """
    root = output_root or shared_dir(spark, RESULTS_FOLDER, "batch")
    tables = read_tables(spark, tables_dir)
    # Favourite genres and loyalty both start from plays per (listener, genre);
    # that pass over the log is made once and stored for both.
    genre_counts = materialize(profiles.attribute_counts(tables.plays, tables.tracks, "genre"))
    # Night owls and the Sad-listener cohort both start from per-listener
    # counts (night plays, Sad plays, all plays); one pass gives all three.
    per_user = materialize(listener_counts(tables.plays, tables.tracks))
    shared = {
        "user_favorite_genres": lambda t: profiles.favorite_genres_from_counts(genre_counts),
        "genre_loyalty_scores": lambda t: segments.loyal_users_from_scores(
            materialize(segments.loyalty_scores_from_counts(genre_counts))
        ),
        "night_owl_users": lambda t: segments.night_owls_from_counts(per_user),
        "happy_recommendations": lambda t: recommend.recommend_songs(
            t.plays, t.tracks, shares=per_user.select("user_id", "mood_plays", "total_plays", "share")
        ),
    }
    counts = []
    for name in PUBLISHED:
        analysis = shared.get(name)
        written = publish_tables(spark, tables, name, root, analysis)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def csv_analysis_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The six published analyses over the exported CSV files alone, in one result.

    Plays come from the exported log files, whose columns are found by header
    name; songs from the catalog and the exported catalog files. Each analysis
    is written as headered CSV, and its rows come back with the analysis' name,
    the ids and genre they carry, and their main figure as ``value``.
    """
    root = output_root or shared_dir(spark, RESULTS_FOLDER, "csv-files")
    lines = read_csv_exports(spark, tables_dir)
    no_arrival = F.lit(None).cast("timestamp_ntz").alias("ingested_at")
    plays = parse_listening_logs(lines).select("user_id", "song_id", "played_at", "duration_sec", no_arrival)
    catalog = partner.merged_catalog(read_tracks(spark, tables_dir), lines)
    tables = Tables(plays=materialize(plays), tracks=materialize(catalog.select(*TRACK_COLUMNS)))
    figures = {
        "user_favorite_genres": "play_count", "top_songs_this_week": "play_count",
        "avg_listen_time_per_song": "avg_duration_sec", "genre_loyalty_scores": "loyalty_score",
        "night_owl_users": "night_play_ratio",
    }
    results = []
    for name in PUBLISHED:
        rows = publish_tables(spark, tables, name, root)
        genre = "favorite_genre" if "favorite_genre" in rows.columns else "genre"
        columns = {"user_id": "user_id", "song_id": "song_id", "genre": genre, "value": figures.get(name)}
        types = {"value": "double"}
        results.append(
            rows.select(
                F.lit(name).alias("analysis"),
                *[
                    (F.col(c) if c in rows.columns else F.lit(None)).cast(types.get(column, "string")).alias(column)
                    for column, c in columns.items()
                ],
            )
        )
    return reduce(DataFrame.unionByName, results)


def listener_counts(plays: DataFrame, tracks: DataFrame, mood: str = "Sad") -> DataFrame:
    """Per non-NULL listener: night plays, plays of ``mood``, all plays and the mood share."""
    played = enrich(
        plays.where(F.col("user_id").isNotNull()).select("user_id", "song_id", "played_at"), tracks, ("mood",)
    )
    counts = played.groupBy("user_id").agg(
        F.count_if(is_night(F.col("played_at"))).alias("night_plays"),
        F.count_if(F.col("mood") == mood).alias("mood_plays"),
        F.count("*").alias("total_plays"),
    )
    return counts.withColumn("share", ratio(F.col("mood_plays"), F.col("total_plays")))


# --- the other analyses --------------------------------------------------------


def enrich_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return _enrich_logs(t.plays, t.tracks)


def user_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return profiles.user_genre_counts(t.plays, t.tracks)


def user_total_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.user_total_plays(read_plays(spark, tables_dir))


def user_genre_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return profiles.user_genre_shares(t.plays, t.tracks)


def user_mood_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return profiles.user_mood_shares(t.plays, t.tracks)


def unique_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.unique_listeners(read_plays(spark, tables_dir))


def approx_unique_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_unique_listeners(read_plays(spark, tables_dir))


def user_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return profiles.listening_profile(t.plays, t.tracks)


def user_weekly_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.weekly_listening(read_plays(spark, tables_dir))


def recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return songs.recent_plays(read_plays(spark, tables_dir))


def recent_plays_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return songs.recent_plays(read_plays(spark, tables_dir), bounded=True)


def top_songs_bounded_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return songs.top_songs(t.plays, t.tracks, bounded=True)


def weekly_top_songs_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return songs.weekly_top_songs_per_genre(t.plays, t.tracks)


def song_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return songs.song_weekly_report(t.plays, t.tracks)


def songs_by_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return songs.songs_by_mood(read_tracks(spark, tables_dir))


def catalog_mood_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return songs.catalog_mood_counts(read_tracks(spark, tables_dir))


def genre_mood_play_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return songs.genre_mood_play_matrix(t.plays, t.tracks)


def night_play_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.night_play_ratios(read_plays(spark, tables_dir))


def night_owl_favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segments.night_owl_favorite_genres(t.plays, t.tracks)


def loyalty_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segments.loyalty_scores(t.plays, t.tracks)


def loyalty_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segments.loyalty_threshold(segments.loyalty_scores(t.plays, t.tracks))


def loyalty_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segments.loyalty_threshold_approx(segments.loyalty_scores(t.plays, t.tracks))


def strict_genre_loyalists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segments.strict_loyalists(t.plays, t.tracks)


def sad_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return recommend.mood_listeners(t.plays, t.tracks)


def happy_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommendation_pool(read_tracks(spark, tables_dir))


def listening_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return recommend.listening_history(t.plays, recommend.mood_listeners(t.plays, t.tracks))


def catalog_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalog_duplicate_ids(read_tracks(spark, tables_dir))


def unmatched_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.unmatched_song_plays(t.plays, t.tracks)


def play_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.play_quality_report(t.plays, t.tracks)


def nonstandard_catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nonstandard_catalog_labels(read_tracks(spark, tables_dir))


def merged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner.merged_catalog(read_tracks(spark, tables_dir), read_csv_exports(spark, tables_dir))


def partner_plays_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner.partner_plays_enriched(read_tracks(spark, tables_dir), read_csv_exports(spark, tables_dir))


def export_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner.export_ingest_report(read_csv_exports(spark, tables_dir))


def combined_favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return partner.combined_favorite_genres(t.plays, t.tracks, read_csv_exports(spark, tables_dir))


def combined_night_owls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner.combined_night_owls(read_plays(spark, tables_dir), read_csv_exports(spark, tables_dir))


# --- one row per real play -------------------------------------------------------


def clean_play_log(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the clean log, partitioned by play date, and the rows set aside with a reason; return the clean log."""
    root = result_dir(spark, "clean_play_log", output_root)
    classified = play_log.classify_plays(read_plays(spark, tables_dir))
    clean = materialize(play_log.merge_deliveries(classified))
    # Ranges of time put a day in few tasks, and a busy day in several.
    by_time = clean.withColumn("play_date", F.to_date("played_at")).repartitionByRange("played_at", "user_id")
    by_time.write.mode("overwrite").partitionBy("play_date").parquet(f"{root}/plays")
    unusable = classified.where(F.col("reason").isNotNull()).drop("repaired_id")
    unusable.write.mode("overwrite").parquet(f"{root}/set_aside")
    return clean


def unified_play_log(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write and return one log of the keyed plays and exports, each play once."""
    unified = materialize(
        play_log.unified_plays(read_keyed_plays(spark, tables_dir), read_keyed_exports(spark, tables_dir))
    )
    unified.write.mode("overwrite").parquet(result_dir(spark, "unified_play_log", output_root))
    return unified


def partner_play_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_log.play_overlap(read_keyed_plays(spark, tables_dir), read_keyed_exports(spark, tables_dir))


def plays_matched_without_key(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Log and export records of the same play, found without its key; how often that is right is written as CSV."""
    plays, exports = read_keyed_plays(spark, tables_dir), read_keyed_exports(spark, tables_dir)
    pairs = play_matching.match_plays(plays, exports)
    write_csv(play_matching.match_quality(pairs, plays, exports), result_dir(spark, "plays_matched_without_key", output_root))
    return pairs


def incremental_listener_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Add all days of arrival that the counts in ``folder`` lack, and return the counts; a new folder starts from nothing."""
    t = read_tables(spark, tables_dir)
    counts = running_counts.RunningCounts(spark, folder or result_dir(spark, f"incremental_listener_counts/{uuid.uuid4().hex}"))
    counts.add_new_days(t.plays, t.tracks)
    return counts.read()


# --- how songs relate ----------------------------------------------------------------


def similar_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return song_relations.similar_songs(t.plays, t.tracks)


def song_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return song_relations.song_transition_rank(t.plays, t.tracks)


# --- when people listen, and to what ------------------------------------------------


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening_times.listening_sessions(read_plays(spark, tables_dir))


def weekday_hour_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening_times.weekday_hour_listening(read_plays(spark, tables_dir))


def listener_segments(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The segment of each listener; each segment's size and mean profile are written as CSV."""
    t = read_tables(spark, tables_dir)
    segmented = materialize(taste.segment_listeners(materialize(taste.taste_profiles(t.plays, t.tracks))))
    write_csv(taste.segment_summary(segmented), result_dir(spark, "listener_segments", output_root))
    return segmented.select("user_id", "segment")


def taste_recommendations(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Ten unheard songs per listener; how many were played afterwards is written as CSV."""
    t = read_tables(spark, tables_dir)
    recommended, report = taste.taste_recommendations(t.plays, t.tracks)
    write_csv(report, result_dir(spark, "taste_recommendations", output_root))
    return recommended


# --- reach, trends and accounts -----------------------------------------------------


def plays_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return reach.plays_rollup(t.plays, t.tracks)


def listener_sketches(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Store a summary of listeners per date and genre; return the listeners by period estimated from what is stored."""
    t = read_tables(spark, tables_dir)
    path = result_dir(spark, "listener_sketches", output_root)
    sketches = reach.daily_listener_sketches(t.plays, t.tracks)
    sketches.write.mode("overwrite").parquet(path)
    return reach.listeners_by_period(spark.read.schema(sketches.schema).parquet(path))


def song_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.song_breakouts(read_plays(spark, tables_dir))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.listener_retention(read_plays(spark, tables_dir))


def artist_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return accounts.artist_payouts(t.plays, t.tracks)


def simultaneous_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.simultaneous_plays(read_plays(spark, tables_dir))
