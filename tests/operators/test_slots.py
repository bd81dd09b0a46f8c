import pytest
from pyspark.ml.linalg import SparseVector

from clickmill.operators.slots import SlotLayout
from clickmill.session import BROADCAST_BYTES_KEY, session_settings
from clickmill.sources.tables import create_local_dataframe
from tests.support import get_physical_plan

LAYOUT = SlotLayout(numeric=("size",), categorical=("colour", "shape"))
SCHEMA = "size int, colour string, shape string"
EDGE_CASE_VALUES = [
    "",
    " ",
    "null",
    "a",
    "A",
    'a"b',
    "a\\b",
    "a.b",
    "\t",
    "\0",
    "é",
    "🙂",
    "～",
]


@pytest.mark.parametrize(
    ("more_values", "broadcast_limit", "join"),
    [(0, 1 << 20, None), (2000, 1 << 20, "BroadcastHashJoin"), (0, 0, "SortMergeJoin")],
    ids=["inline", "broadcast", "shuffled"],
)
def test_encoding_is_consistent_across_lookup_strategies(
    spark, more_values, broadcast_limit, join
):
    colours = sorted([*EDGE_CASE_VALUES, *map(str, range(more_values))])
    training_rows = [(i, colour, "a") for i, colour in enumerate(colours)]
    unseen_rows = [(-1, "new", "a"), (-2, None, "A")]
    settings = {
        BROADCAST_BYTES_KEY: broadcast_limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        encoder = LAYOUT.fit(create_local_dataframe(spark, training_rows, SCHEMA))
        encoded_df = encoder.encode(
            create_local_dataframe(spark, training_rows + unseen_rows, SCHEMA)
        )
        assert (
            join in get_physical_plan(encoded_df)
            if join
            else "Join" not in get_physical_plan(encoded_df)
        )
        actual = {
            row["size"]: (row.features, row.unseen) for row in encoded_df.collect()
        }

    num_features = len(colours) + 2
    assert actual == {
        **{
            i: (SparseVector(num_features, {0: i, i + 1: 1, num_features - 1: 1}), 0)
            for i, _, _ in training_rows
        },
        -1: (SparseVector(num_features, {0: -1, num_features - 1: 1}), 1),
        -2: (SparseVector(num_features, {0: -2}), 2),
    }
