import json

import pytest

from clickmill.catalog import JOBS, named_queries
from clickmill.cli import build_parser, main
from clickmill.models.recommender import Recommender
from clickmill.storage.versions import read_published_table
from clickmill.streaming.logs import read_first_token_counts
from tests.support import add_clicks, assert_rows, write_text


@pytest.mark.parametrize("job", JOBS)
def test_job_help_shows_docstring_summary(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert JOBS[job].__doc__.partition("\n")[0] in capsys.readouterr().out


def test_parses_json_overrides():
    argv = [
        "compare-overrides",
        "points",
        "--overrides",
        '{"maxIter": 20}',
        '{"maxIter": 30}',
    ]
    assert build_parser().parse_args(argv).overrides == [
        {"maxIter": 20},
        {"maxIter": 30},
    ]


def test_publishes_named_query_result(spark, small_dir, tmp_path):
    main(["query", "goods.click_audit", small_dir, "--target", str(tmp_path)])
    expected = named_queries()["goods.click_audit"](spark, small_dir).collect()
    assert read_published_table(spark, str(tmp_path), "result").collect() == expected


def test_sql_joins_files_with_inferred_schemas(spark, tmp_path):
    people_dir = write_text(
        tmp_path / "people", "a.json", ['{"name":"a","home":{"zone":2},"age":7}']
    )
    zones_dir = write_text(tmp_path / "zones", "a.csv", ["zone,size", "2,1.5", "3,4"])
    tables = {
        "people": {"format": "json", "path": people_dir},
        "zones": {"format": "csv", "path": zones_dir},
    }
    statement = (
        "SELECT name, age + 1 AS age, size FROM people JOIN zones ON home.zone = zone"
    )
    for _ in range(2):
        main(["sql", statement, json.dumps(tables), "--target", str(tmp_path / "out")])
    assert_rows(
        read_published_table(spark, str(tmp_path / "out"), "result"), [("a", 8, 1.5)]
    )


def test_stream_with_zero_interval_drains_source(spark, tmp_path):
    source = write_text(tmp_path / "in", "a.log", ["WARN x"])
    target = str(tmp_path / "out")
    main(
        [
            "count-tokens",
            source,
            target,
            str(tmp_path / "checkpoint"),
            "--interval",
            "0",
        ]
    )
    assert_rows(
        read_first_token_counts(spark, target).drop("batch_start"), [("WARN", 1)]
    )


def test_model_lifecycle_with_custom_settings(spark, tmp_path, capsys):
    source = add_clicks(
        tmp_path, [(user, item) for user in "abcdef" for item in "uvwxyz"]
    )
    model_dir, run_dir, recommendations_dir = (
        str(tmp_path / name) for name in ("model", "run", "lists")
    )
    main(
        [
            "train-goods",
            source,
            model_dir,
            "--settings",
            '{"iterations": 1}',
            "--target",
            run_dir,
        ]
    )
    assert read_published_table(spark, run_dir, "predictions").count() == 36

    main(
        [
            "retrain-goods",
            source,
            model_dir,
            "--settings",
            '{"iterations": 1, "rank": 2}',
        ]
    )
    assert Recommender.load(spark, model_dir).rank == 2
    main(["serve-goods", model_dir, recommendations_dir, "--limit", "3"])
    assert (
        read_published_table(spark, recommendations_dir, "goods_for_users").count()
        == 18
    )

    capsys.readouterr()
    main(["list-obsolete", model_dir, "--spare-versions", "0"])
    assert capsys.readouterr().out == f"{model_dir}/v000001\n"


def test_rejects_unknown_setting_before_running_job(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["train-trees", "vectors", "--settings", '{"leaves": 8}'])
    assert "invalid settings value" in capsys.readouterr().err
