import hashlib
import math
from datetime import datetime

from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, lit, timestamp_micros

from clickmill.functions.metrics import log_loss, sigmoid
from clickmill.functions.splits import random_split, md5_split
from clickmill.functions.times import as_utc, floor_time
from clickmill.functions.vectors import (
    is_finite_vector,
    unpack_sparse_vector,
    sparse_vector,
)
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows


def test_floor_time_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    cases = [
        (datetime(2024, 3, 10, 2, 30, 19, 999999), datetime(2024, 3, 10, 2, 30, 10)),
        (datetime(2024, 3, 10, 3, 0, 0), datetime(2024, 3, 10, 3, 0, 0)),
        (datetime(1969, 12, 31, 23, 59, 59, 5), datetime(1969, 12, 31, 23, 59, 50)),
        (None, None),
    ]
    df = create_local_dataframe(
        spark, [case[:1] for case in cases], "moment timestamp_ntz"
    )
    assert_rows(df.select("moment", floor_time(col("moment"), 10)), cases)


def test_as_utc_ignores_session_time_zone(spark):
    actual = spark.range(1).select(as_utc(timestamp_micros(lit(86_400_000_001))))
    assert_rows(actual, [(datetime(1970, 1, 2, 0, 0, 0, 1),)])


def test_is_finite_vector_requires_expected_length_and_finite_values(spark):
    arrays = [
        [1.0, -2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
    ]
    df = create_local_dataframe(
        spark, list(enumerate([*arrays, [-math.inf, 0.0]])), "n int, v array<double>"
    )
    assert_rows(
        df.select("n", is_finite_vector(col("v"), 2)), [(n, n == 0) for n in range(8)]
    )


def test_sparse_vector_keeps_explicit_zeros(spark):
    vector = sparse_vector(6, lit([0, 4]), lit([0.0, 2147483647.0]))
    row = spark.range(1).select(vector, *unpack_sparse_vector(vector)).first()
    assert tuple(row) == (
        SparseVector(6, [0, 4], [0, 2147483647]),
        6,
        [0, 4],
        [0, 2147483647],
    )


def test_log_loss_is_numerically_stable_for_extreme_logits(spark):
    df = create_local_dataframe(
        spark, [(1, 0.0), (0, 5000.0), (1, 5000.0), (1, -5000.0)], "y int, z double"
    )
    actual = df.select(log_loss(col("y"), col("z")), sigmoid(col("z")))
    assert_rows(actual, [(math.log(2), 0.5), (5000.0, 1.0), (0.0, 1.0), (5000.0, 0.0)])


def test_random_split_depends_only_on_key_and_seed(spark):
    def get_train_ids(num_partitions, seed):
        df = spark.range(20_000, numPartitions=num_partitions)
        return {
            row.id
            for row in df.where(random_split("id", seed=seed) == "train").collect()
        }

    assert (
        get_train_ids(1, seed=1) == get_train_ids(7, seed=1) != get_train_ids(7, seed=2)
    )
    assert abs(len(get_train_ids(1, seed=1)) - 16_000) <= 2 * math.sqrt(20_000)


def test_md5_split_matches_hashlib_reference(spark):
    pairs = [(f"ü{number}", item) for number in range(50) for item in ("", "G1")]

    def expected_split(user, item):
        digest = hashlib.md5(f"{user}::{item}".encode()).hexdigest()
        return "train" if int(digest[:8], 16) % 10 < 8 else "test"

    actual = create_local_dataframe(spark, pairs, "u string, i string").select(
        "*", md5_split("u", "i")
    )
    assert_rows(actual, [(*pair, expected_split(*pair)) for pair in pairs])
