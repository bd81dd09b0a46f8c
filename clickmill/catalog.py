"""Registry of jobs and data directory queries, keyed by CLI name."""

import importlib
import inspect
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans import adhoc, landing
from clickmill.plans.census import (
    audits,
    classifiers,
    comparison,
    explanation,
    features,
)
from clickmill.plans.events import audits as event_audits
from clickmill.plans.events import counts, estimates, funnel, retention
from clickmill.plans.exports import jobs as exports
from clickmill.plans.goods import backtest, clicks, ids, rating_table
from clickmill.plans.goods import training as goods
from clickmill.plans.movies import loading
from clickmill.plans.movies import training as movies
from clickmill.plans.people import jobs as people
from clickmill.plans.points import evaluation
from clickmill.plans.points import training as points
from clickmill.plans.serving import cold_start, export, lists, monitoring, reranking
from clickmill.storage import housekeeping, versions
from clickmill.streaming import (
    archive,
    events,
    logs,
    scoring,
    sessions,
    topic_clicks,
    topic_landing,
    topic_monitoring,
)

_BATCH_SUBJECTS = (
    "census",
    "events",
    "exports",
    "goods",
    "movies",
    "people",
    "points",
    "serving",
)
_QUERY_MODULES = {
    **{subject: f"clickmill.plans.{subject}.queries" for subject in _BATCH_SUBJECTS},
    "streaming": "clickmill.streaming.queries",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by qualified name such as ``goods.click_ratings``."""
    return {
        f"{subject}.{name}": function
        for subject, module in _QUERY_MODULES.items()
        for name, function in vars(importlib.import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on the tables of a data folder."""
    return named_queries()[name](spark, data_dir)


JOBS: Mapping[str, Callable[..., Any]] = {
    "query": run_query,
    "sql": adhoc.run_sql,
    "land-lines": landing.land_lines,
    "land-documents": landing.land_documents,
    "list-obsolete": housekeeping.list_obsolete,
    "export-current": versions.export_current,
    "age-report": people.publish_age_report,
    "export-report": exports.report_on_exports,
    "load-exports": exports.load_exports,
    "event-report": counts.report_on_events,
    "audit-events": event_audits.audit_events,
    "active-users": estimates.estimate_active_users,
    "purchase-funnel": funnel.follow_purchases,
    "retention-report": retention.publish_retention,
    "write-ids": ids.write_id_tables,
    "merge-ids": ids.merge_new_codes,
    "combine-ratings": clicks.combine_ratings,
    "merge-daily-clicks": rating_table.merge_daily_clicks,
    "train-goods": goods.train_recommender,
    "retrain-goods": goods.retrain_recommender,
    "refresh-goods": goods.refresh_recommender,
    "compare-recommenders": backtest.compare_recommenders,
    "serve-goods": lists.serve_recommendations,
    "serve-active-users": cold_start.serve_active_users,
    "rerank-goods": reranking.rerank_goods,
    "monitor-goods": monitoring.monitor_recommender,
    "compare-versions": monitoring.compare_versions,
    "export-mllib": export.export_to_mllib,
    "quarantine-ratings": loading.quarantine_bad_lines,
    "load-ratings": loading.load_flawless_files,
    "merge-ratings": loading.merge_latest_ratings,
    "split-ratings": loading.split_ratings,
    "recommend-movies": movies.recommend_movies,
    "factorise-movies": movies.train_from_fixed_start,
    "audit-census": audits.audit_census_files,
    "prepare-census": features.prepare_vectors,
    "save-dictionary": features.save_base_dictionary,
    "encode-census": features.encode_later_files,
    "train-trees": classifiers.train_trees_on_vectors,
    "count-useful-trees": classifiers.score_after_each_tree,
    "compare-classifiers": comparison.compare_classifiers,
    "train-income-model": classifiers.train_income_model,
    "explain-income-model": explanation.explain_income_model,
    "compare-overrides": points.compare_overrides,
    "evaluate-classifier": evaluation.evaluate_classifier,
    "archive-topics": archive.archive_topics,
    "count-records": topic_monitoring.count_records,
    "track-offsets": topic_monitoring.track_offsets,
    "land-events": topic_landing.land_events,
    "sort-out-json": topic_landing.sort_out_invalid_json,
    "consume-from-latest": topic_landing.consume_from_latest,
    "rate-clicks": topic_clicks.rate_clicks,
    "answer-clicks": topic_clicks.answer_clicks,
    "count-tokens": logs.count_first_tokens,
    "rank-tokens": logs.rank_first_tokens,
    "estimate-tokens": logs.estimate_distinct_tokens,
    "count-hourly-events": events.count_hourly_events,
    "flag-heavy-users": events.flag_heavy_users,
    "track-sessions": sessions.track_sessions,
    "score-census": scoring.score_census_files,
}
