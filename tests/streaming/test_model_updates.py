"""A running stream picks up a newly published model version without a restart."""

import json

import pytest
from pyspark.errors import AnalysisException

from clickmill.models.boosting import TreeSettings
from clickmill.models.recommender import Recommender
from clickmill.plans.census.classifiers import train_income_model
from clickmill.sources.documents import GOODS_CLICK
from clickmill.sources.streams import EVENT_TOPICS
from clickmill.sources.tables import SCHEMAS, create_local_dataframe
from clickmill.storage.versions import make_latest_version_loader
from clickmill.streaming.scoring import read_scores, score_census_files
from clickmill.streaming.topic_clicks import answer_clicks, read_answers
from tests.plans.test_census import line
from tests.support import NOON, add_lines, add_rows, assert_rows


@pytest.fixture
def folders(spark, tmp_path):
    """Yield the model, target and checkpoint paths, and stop active streams on teardown."""
    yield [str(tmp_path / name) for name in ("model", "out", "checkpoint")]
    for stream in spark.streams.active:
        stream.stop()


def test_each_version_is_loaded_once(spark, tmp_path):
    loaded_versions = []
    (tmp_path / "v000001").mkdir()
    load_latest = make_latest_version_loader(
        spark, str(tmp_path), lambda _, version: loaded_versions.append(version)
    )
    for name in ("_pending-1", "v000002", "_pending-2"):
        (tmp_path / name).mkdir()
        load_latest()
    assert loaded_versions == [f"{tmp_path}/v000001", f"{tmp_path}/v000002"]


def test_missing_model_fails_before_stream_starts(spark, tmp_path, folders):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        answer_clicks(spark, add_rows(tmp_path, "topic_records", []), *folders)
    assert not spark.streams.active


def test_click_recommendations_use_latest_model(spark, tmp_path, folders):
    def publish_model_and_add_click(version):
        rows_by_table = {
            "saved_users": [(0, "u")],
            "saved_goods": [(version, "offered")],
            "user_factors": [(0, [1.0] * 10)],
            "goods_factors": [(version, [1.0] * 10)],
        }
        tables = {
            name: create_local_dataframe(spark, rows_by_table[name], SCHEMAS[name])
            for name in rows_by_table
        }
        Recommender(**tables).publish(folders[0])
        click = {"loginUserId": "u", "eventName": GOODS_CLICK}
        payload = json.dumps({**click, "eventVariable": {"commodity_no": "clicked"}})
        record = EVENT_TOPICS[0], 0, version, NOON, "u", payload
        return add_rows(tmp_path, "topic_records", [record])

    stream = answer_clicks(spark, publish_model_and_add_click(1), *folders, interval=1)
    stream.processAllAvailable()
    publish_model_and_add_click(2)
    stream.processAllAvailable()
    recommendations_df = read_answers(spark, folders[1])
    assert_rows(
        recommendations_df.select("msg_offset", "next_item_id"), [(1, 1), (2, 2)]
    )


def test_census_scoring_uses_latest_model(spark, tmp_path, folders):
    def publish_model_and_add_line(version, high_income_age, low_income_age, stacked):
        training_lines = [line(high_income_age, label=">50K"), line(low_income_age)] * 5
        source = add_lines(
            tmp_path / f"wave-{version}", "census_lines", training_lines, "base.csv"
        )
        train_income_model(spark, source, folders[0], TreeSettings(trees=1), stacked)
        return add_lines(tmp_path, "census_lines", [line("60")], first_id=version)

    source = publish_model_and_add_line(1, "20", "60", stacked=False)
    stream = score_census_files(spark, source, *folders, interval=1)
    stream.processAllAvailable()
    publish_model_and_add_line(2, "60", "20", stacked=True)
    stream.processAllAvailable()
    scores_df = read_scores(spark, folders[1])
    assert_rows(
        scores_df.select("line_id", scores_df.probability > 0.5),
        [(1, False), (2, True)],
    )
