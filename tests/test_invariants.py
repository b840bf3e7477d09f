"""Laws that tie the analyses together, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from playstats.operators.catalog import enrich_logs
from playstats.plans import profiles, recommend, segments, songs
from playstats.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001)


def test_shares_sum_to_one(tables):
    for shares in (
        profiles.user_genre_shares(tables.plays, tables.tracks),
        profiles.user_mood_shares(tables.plays, tables.tracks),
    ):
        per_user = shares.groupBy("user_id").agg(
            F.sum("proportion").alias("s"), F.countDistinct("total_plays").alias("totals")
        )
        assert per_user.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
        assert per_user.where(F.col("totals") != 1).count() == 0


def test_counts_add_up_to_the_log(tables):
    n = tables.plays.count()
    assert enrich_logs(tables.plays, tables.tracks).count() == n
    assert profiles.user_genre_counts(tables.plays, tables.tracks).agg(F.sum("play_count")).collect()[0][0] == n
    assert profiles.user_total_plays(tables.plays).agg(F.sum("total_plays")).collect()[0][0] == n
    avg = songs.avg_listen_time(tables.plays, tables.tracks)
    assert avg.agg(F.sum("play_count")).collect()[0][0] == n
    assert avg.count() == tables.plays.select("song_id").distinct().count()


def test_loyalty_rows_are_the_favourite_genres(tables):
    fav = profiles.favorite_genres(tables.plays, tables.tracks).where(F.col("user_id").isNotNull())
    loyal = segments.loyalty_scores(tables.plays, tables.tracks)
    a = fav.select("user_id", "favorite_genre", "play_count")
    b = loyal.select("user_id", "favorite_genre", F.col("plays_in_genre").alias("play_count"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_recommendations_are_unheard(tables):
    recs = recommend.recommend_songs(tables.plays, tables.tracks)
    heard = tables.plays.select("user_id", "song_id").distinct()
    assert recs.count() > 0
    assert recs.join(heard, ["user_id", "song_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id").count().where(F.col("count") > 3).count() == 0


def test_bounded_week_is_inside_the_open_week(tables):
    open_week = songs.recent_plays(tables.plays)
    bounded = songs.recent_plays(tables.plays, bounded=True)
    assert bounded.exceptAll(open_week).count() == 0
    assert bounded.where(F.col("played_at") >= F.lit("2025-04-02 00:00:00").cast("timestamp_ntz")).count() == 0


def test_night_owls_are_the_high_ratio_rows(tables):
    owls = segments.night_owls(tables.plays)
    ratios = segments.night_play_ratios(tables.plays).where(F.col("night_play_ratio") > 0.3)
    assert owls.exceptAll(ratios).count() == 0 and ratios.exceptAll(owls).count() == 0


def test_profile_agrees_with_the_other_analyses(tables):
    profile = profiles.listening_profile(tables.plays, tables.tracks)
    ratios = segments.night_play_ratios(tables.plays)
    joined = profile.join(ratios, "user_id")
    assert joined.where(profile["night_play_ratio"] != ratios["night_play_ratio"]).count() == 0
    sad = profiles.user_mood_shares(tables.plays, tables.tracks).where(F.col("mood") == "Sad")
    assert profile.join(sad, "user_id").where(F.abs(F.col("sad_share") - F.col("proportion")) > 1e-12).count() == 0
    loyal = segments.loyalty_scores(tables.plays, tables.tracks).select("user_id", F.col("loyalty_score").alias("ls"))
    assert profile.join(loyal, "user_id").where(F.abs(F.col("loyalty_score") - F.col("ls")) > 1e-12).count() == 0


def test_song_report_agrees_with_listen_time_and_chart(tables):
    report = songs.song_weekly_report(tables.plays, tables.tracks)
    avg = songs.avg_listen_time(tables.plays, tables.tracks).where(F.col("song_id").isNotNull())
    joined = report.join(avg, "song_id")
    assert joined.count() == report.count()
    assert joined.where(F.col("total_plays") != F.col("play_count")).count() == 0
    chart = songs.top_songs(tables.plays, tables.tracks).where(F.col("song_id").isNotNull())
    week = report.select("song_id", "week_plays").join(chart.select("song_id", "play_count"), "song_id")
    assert week.where(F.col("week_plays") != F.col("play_count")).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from playstats.plans import jobs
    from playstats.sources import exports
    from tests.oracle import assert_same, duckdb_frame

    cases = [
        (jobs.night_play_ratios, segments.NIGHT_PLAY_RATIOS_SQL),
        (jobs.top_songs_bounded_week, songs.TOP_SONGS_BOUNDED_WEEK_SQL),
        (jobs.user_weekly_listening, profiles.USER_WEEKLY_LISTENING_SQL),
        (exports.rejected_export_lines_job, exports.REJECTED_EXPORT_LINES_SQL),
        (lambda s, d: exports.parse_listening_logs(exports.read_csv_exports(s, d)), exports.INGEST_LISTENING_LOGS_SQL),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    # A zone with a daylight-saving switch inside the log's month.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in cases:
            assert_same(job(spark, sf001), duckdb_frame(sf001, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_recommendation_plan_does_not_grow_with_the_cohort(tables):
    def plan_size(min_share):
        df = recommend.recommend_songs(tables.plays, tables.tracks, min_share=min_share)
        return len(df._jdf.queryExecution().executedPlan().toString().splitlines()), df.count()

    small_plan, small_rows = plan_size(0.3)
    large_plan, large_rows = plan_size(0.1)
    assert large_rows > small_rows
    assert large_plan == small_plan
