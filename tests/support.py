"""Helpers for building small test inputs and comparing results."""

import math
import os
import uuid
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.sources.documents import GOODS_CLICK
from clickmill.sources.lines import LINE_TABLE_SCHEMA
from clickmill.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(sql).arrow())


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(row)


def _to_sorted_tuples(table):
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected tuples, in any order, with a float tolerance."""
    actual = _to_sorted_tuples(df.toArrow())
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for row, expected_row in zip(actual, expected):
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float) and expected_value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (row, expected_row)
            else:
                assert value == expected_value, (row, expected_row)


def assert_same_rows(df, expected_table):
    """Assert that ``df`` has the same columns and rows as an Arrow table."""
    assert df.columns == expected_table.column_names
    assert_rows(df, _to_sorted_tuples(expected_table))


def add_rows(data_dir, table_name, rows):
    """Append tuples to a table in ``data_dir`` as one Parquet file and return the table's path."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_name, LINE_TABLE_SCHEMA))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(table, temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])
    return str(table_dir)


def add_lines(
    data_dir, table_name, lines, file_name="a.txt", first_id=0, arrived_at=NOON
):
    """Append one file's lines to a line table and return the table's path."""
    rows = [
        (first_id + i, file_name, i + 1, arrived_at, line)
        for i, line in enumerate(lines)
    ]
    return add_rows(data_dir, table_name, rows)


def write_text(folder, file_name, lines):
    """Write a text file and return its folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(folder)


def corrupt_files(folder):
    """Corrupt all files, preserving size and mtime, so tests can verify that no job reads them."""
    for path in filter(Path.is_file, Path(folder).rglob("*")):
        original_stat = path.stat()
        path.write_bytes(
            (b"9::9::9::9\n" * original_stat.st_size)[: original_stat.st_size]
        )
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_event_row(
    doc_id, user, item=None, event_name=GOODS_CLICK, received=NOON, happened=NOON
):
    """Build an ``event_docs`` row."""
    return doc_id, received, happened, user, event_name, {"commodity_no": item}


def add_clicks(data_dir, pairs):
    """Append one goods click per (user, item) pair to ``event_docs`` and return its path."""
    return add_rows(
        data_dir,
        "event_docs",
        [make_event_row(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(edges):
    """Yield the connected components of a small graph using breadth-first search."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    while neighbors:
        component = set()
        frontier = {next(iter(neighbors))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbors.pop, frontier)) - component
        yield component


def fit_ridge_regression(features, targets, reg_param):
    """Return the weights w that minimise the sum of squared errors plus reg_param * n * ||w||^2."""
    features = np.array(features, float)
    penalty = reg_param * len(features) * np.eye(features.shape[1])
    return np.linalg.solve(
        features.T @ features + penalty, features.T @ np.array(targets, float)
    )


def fit_logistic_regression(features, labels, reg_param):
    """Fit the intercept and weights by Newton's method, with a variance-scaled L2 penalty."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag(reg_param * design.var(axis=0, ddof=1))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + penalty @ weights
        variances = np.asarray(probabilities * (1 - probabilities))[:, None]
        weights -= np.linalg.solve(
            design.T @ (variances * design) / len(labels) + penalty, gradient
        )
    return weights[0], weights[1:]


def mean_log_loss(labels, probabilities):
    """Return the mean log loss, given positive-class probabilities."""
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def root_mean_square(errors):
    """Return the root mean square of the errors (RMSE)."""
    return math.sqrt(np.mean(np.square(np.asarray(errors, float))))
