"""Run ad hoc SQL over files registered as temp views, without requiring a declared schema."""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickmill.storage.versions import publish_tables

_READ_DEFAULTS = {"csv": {"header": True, "inferSchema": True}}


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, Mapping[str, Any]],
    target: str | None = None,
    file_format: str = "parquet",
    views: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a SQL statement over files and publish the result if ``target`` is set.

    ``tables`` maps each table name in the statement to Spark reader options, for example
    {"people": {"format": "json", "path": "in/people"}}. Without a ``schema`` Spark infers one, and
    CSV files are assumed to have a header. Any connector installed on the cluster can be used.
    ``views`` maps view names to SQL queries, each of which may reference the views before it.

    The names are scoped to this call. An existing session view with the same name is shadowed
    in the statements but not modified.
    """
    view_aliases: dict[str, str] = {}

    def run_query(query: str) -> DataFrame:
        if not view_aliases:
            return spark.sql(query)
        ctes = ", ".join(
            f"`{name}` AS (TABLE {view})" for name, view in view_aliases.items()
        )
        return spark.sql(f"WITH {ctes} ({query.rstrip().rstrip(';')}\n)")

    def register_temp_view(df: DataFrame, name: str) -> None:
        if spark.catalog.tableExists(name):
            view_aliases[name] = name = f"view_{uuid.uuid4().hex}"
        df.createTempView(name)
        cleanup_stack.callback(spark.catalog.dropTempView, name)

    with ExitStack() as cleanup_stack:
        for name, options in tables.items():
            defaults = _READ_DEFAULTS.get(options.get("format"), {})
            register_temp_view(spark.read.load(**{**defaults, **options}), name)
        for name, query in (views or {}).items():
            register_temp_view(run_query(query), name)
        result = run_query(statement)
        if target is None:
            return result
        return publish_tables(spark, target, {"result": result}, file_format)["result"]
