import pytest
from pyspark.errors import AnalysisException

from clickmill.plans.adhoc import run_sql
from tests.support import assert_rows, write_text


@pytest.mark.parametrize("own_view", ["other", "people", "adults"])
def test_run_sql_chains_views_and_preserves_existing_temp_views(
    spark, tmp_path, own_view
):
    path = write_text(tmp_path, "a.json", ['{"born":{"age":7}}', '{"born":{"age":30}}'])
    tables = {"people": {"format": "json", "path": path}}
    views = {"adults": "SELECT born.age FROM people WHERE born.age > 17;"}
    spark.range(3).createTempView(own_view)
    try:
        statement = (
            "WITH later AS (SELECT age + 1 FROM adults) TABLE later -- next year"
        )
        result_df = run_sql(spark, statement, tables, views=views)
        with pytest.raises(AnalysisException):
            run_sql(spark, "SELECT absent FROM adults", tables, views=views)
        assert [view.name for view in spark.catalog.listTables()] == [own_view]
        assert spark.table(own_view).count() == 3
        assert_rows(result_df, [(31,)])
    finally:
        spark.catalog.dropTempView(own_view)
