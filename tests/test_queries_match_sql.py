"""Every query with an exact result matches its reference SQL, run in DuckDB on the same tables."""

import pytest

from clickmill.catalog import named_queries
from clickmill.plans.census import queries as census
from clickmill.plans.census import sql as census_sql
from clickmill.plans.events import queries as events
from clickmill.plans.events import sql as events_sql
from clickmill.plans.exports import queries as exports
from clickmill.plans.exports import sql as exports_sql
from clickmill.plans.goods import queries as goods
from clickmill.plans.goods import sql as goods_sql
from clickmill.plans.movies import queries as movies
from clickmill.plans.movies import sql as movies_sql
from clickmill.plans.people import queries as people
from clickmill.plans.people import sql as people_sql
from clickmill.plans.points import queries as points
from clickmill.plans.points import sql as points_sql
from clickmill.plans.serving import queries as serving
from clickmill.plans.serving import sql as serving_sql
from clickmill.streaming import queries as streams
from clickmill.streaming import sql as streams_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    people.age_report: people_sql.PEOPLE_BY_AGE,
    people.distinct_names: people_sql.DISTINCT_NAMES,
    people.age_next_year: people_sql.AGE_NEXT_YEAR,
    people.schema_discovery: people_sql.MEMBER_TYPES,
    exports.report: exports_sql.REPORT_SUMMARY,
    exports.typed_table: exports_sql.TYPED_EVENTS,
    exports.video_events: exports_sql.VIDEO_EVENTS,
    exports.column_types: exports_sql.COLUMN_TYPES,
    events.variable_coverage: events_sql.VARIABLE_COVERAGE,
    events.name_counts: events_sql.NAME_COUNTS,
    events.heavy_users: events_sql.HEAVY_USERS,
    events.daily_activity: events_sql.DAILY_ACTIVITY,
    events.lateness: events_sql.LATENESS_BY_DAY,
    events.spelling_variants: events_sql.SPELLING_VARIANTS,
    events.approx_activity_quantiles: events_sql.ACTIVITY_QUANTILES,
    events.purchase_funnel: events_sql.PURCHASE_FUNNEL,
    events.retention_report: events_sql.WEEKLY_RETENTION,
    goods.click_log: goods_sql.CLICK_LOG,
    goods.click_audit: goods_sql.CLICK_AUDIT,
    goods.daily_top_clicked: goods_sql.DAILY_TOP_CLICKED,
    goods.code_ids: goods_sql.CODE_IDS,
    goods.merged_code_ids: goods_sql.MERGED_CODE_IDS,
    goods.click_ratings: goods_sql.CLICK_RATINGS,
    goods.ratings_stable_split: goods_sql.STABLE_SPLIT,
    goods.ratings_both_sources: goods_sql.RATINGS_FROM_BOTH_SOURCES,
    goods.ratings_daily_upsert: goods_sql.RATINGS_OVER_ALL_DELIVERIES,
    goods.coclick_neighbors: goods_sql.COCLICK_NEIGHBORS,
    goods.coclick_recommendations: goods_sql.COCLICK_RECOMMENDATIONS,
    serving.goods_for_users: serving_sql.GOODS_FOR_USERS,
    serving.lists_by_user: serving_sql.LISTS_BY_USER,
    serving.top_users: serving_sql.USERS_FOR_GOODS,
    serving.goods_for_video_makers: serving_sql.GOODS_FOR_VIDEO_MAKERS,
    serving.users_for_video_goods: serving_sql.USERS_FOR_VIDEO_GOODS,
    serving.unseen_goods: serving_sql.UNSEEN_GOODS,
    serving.similar_goods: serving_sql.SIMILAR_GOODS,
    serving.cold_start_fallback: serving_sql.POPULAR_UNSEEN_GOODS,
    serving.mllib_export: serving_sql.RENUMBERED_FACTORS,
    serving.consistency: serving_sql.ID_STATUSES,
    serving.score_pairs: serving_sql.PAIR_SCORES,
    serving.daily_rmse: serving_sql.DAILY_RMSE,
    serving.ranking_quality: serving_sql.RANKING_QUALITY,
    serving.goods_exposure: serving_sql.GOODS_EXPOSURE,
    movies.parsed_ratings: movies_sql.PARSED_RATINGS,
    movies.rejected_lines: movies_sql.REJECTED_LINES,
    movies.strict_file_load: movies_sql.FILE_LOAD_OUTCOMES,
    movies.latest_upsert: movies_sql.LATEST_RATINGS,
    movies.mean_baselines: movies_sql.MEAN_BASELINE_ERRORS,
    census.clean_rows: census_sql.CLEAN_ROWS,
    census.missing_values: census_sql.MISSING_VALUES,
    census.label_audit: census_sql.LABEL_SPELLINGS,
    census.feature_drift: census_sql.FIELD_DRIFT,
    census.slot_dictionary: census_sql.SLOT_DICTIONARY,
    census.feature_preparation: census_sql.PREPARED_VECTORS,
    census.encode_followup: census_sql.ENCODED_LATER_FILES,
    points.apply_model: points_sql.POINT_SCORES,
    points.model_quality: points_sql.MODEL_QUALITY,
    points.threshold_sweep: points_sql.THRESHOLD_SWEEP,
    points.calibration: points_sql.CALIBRATION,
    streams.topic_archive: streams_sql.ARCHIVED_LINES,
    streams.topic_batch_counts: streams_sql.RECORDS_PER_PERIOD,
    streams.topic_offset_progress: streams_sql.OFFSET_PROGRESS,
    streams.topic_valid_json: streams_sql.RECORD_DESTINATIONS,
    streams.topic_event_table: streams_sql.LANDED_EVENTS,
    streams.topic_from_latest: streams_sql.RECORDS_AFTER_BACKLOG,
    streams.topic_click_ratings: streams_sql.CLICK_RATINGS,
    streams.topic_recommendations: streams_sql.CLICK_ANSWERS,
    streams.log_first_tokens: streams_sql.FIRST_TOKENS_PER_PERIOD,
    streams.log_running_top_tokens: streams_sql.TOP_TOKENS,
    streams.event_hourly_counts: streams_sql.HOURLY_EVENT_COUNTS,
    streams.event_heavy_users: streams_sql.TENTH_EVENTS,
    streams.event_sessions: streams_sql.SESSIONS,
}

# The queries whose plan changes once their tables are too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    events.spelling_variants,
    goods.click_ratings,
    goods.ratings_daily_upsert,
    goods.coclick_neighbors,
    serving.goods_for_users,
    serving.unseen_goods,
    serving.similar_goods,
    serving.cold_start_fallback,
    serving.daily_rmse,
    movies.strict_file_load,
    movies.mean_baselines,
    census.encode_followup,
    streams.topic_from_latest,
    streams.topic_recommendations,
]


def query_name(query):
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=query_name)
def test_matches_sql_on_generated_tables(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(QUERIES_WITH_SQL[query], data_dir))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=query_name)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(
        query(spark, empty_dir), run_sql(QUERIES_WITH_SQL[query], empty_dir)
    )


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=query_name)
def test_matches_sql_with_large_table_plans(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir), run_sql(QUERIES_WITH_SQL[query], small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [q for q in named_queries().values() if q not in QUERIES_WITH_SQL],
    ids=query_name,
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, query):
    expected_row_counts = {
        movies.parameter_search: 6,
        movies.training_convergence: 5,
        streams.topic_live_batches: 2,
    }
    assert len(query(spark, empty_dir).collect()) == expected_row_counts.get(query, 0)
