from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clickmill.functions.text import (
    first_token,
    is_blank,
    to_float,
    to_integer,
    to_time,
)
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows

# The malformed inputs are synthetic.
CASES = {
    to_integer: {
        "7": 7,
        "+007": 7,
        "-2147483648": -2147483648,
        "0" * 40 + "1": 1,
        **dict.fromkeys(
            ["2147483648", " 7", "7 ", "7\n", "7.0", "1e3", "", "-", "٧", "７", None]
        ),
    },
    to_float: {
        "3": 3.0,
        "-0.5": -0.5,
        "+04.50": 4.5,
        **dict.fromkeys(
            ["3.", ".5", "3,5", "NaN", "Infinity", "1e2", "3f", "9" * 39, "", None]
        ),
    },
    to_time: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-02-01 24:00:00", "2024-02-01 23:59:60"]
        ),
        **dict.fromkeys(
            ["2024-2-1 00:00:00", "2024-02-01T00:00:00", "2024-02-01 00:00:00.5"]
        ),
        **dict.fromkeys(["0000-01-01 00:00:00", "1707043473675", "2024-02-01", None]),
    },
    first_token: {
        "a b c": "a",
        "abc": "abc",
        "": "",
        " a": "",
        "a\tb c": "a\tb",
        "a　b": "a　b",
    },
    is_blank: {"": True, "   ": True, "\t": False, " a": False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_conversion(spark, function):
    df = create_local_dataframe(
        spark, [(text,) for text in CASES[function]], "text string"
    )
    assert_rows(df.select("text", function(col("text"))), CASES[function].items())
