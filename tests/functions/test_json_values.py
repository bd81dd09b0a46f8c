import json
import random

from pyspark.sql.functions import col, isnotnull

from clickmill.functions.json_values import (
    get_integer_field,
    get_string_field,
    with_json,
)
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows, get_physical_plan

# Synthetic samples, including intentionally malformed JSON.
JSON_SAMPLES = [
    '{"s":"a","n":1}',
    ' \n{"s":"\\u00e9\\ud83d\\ude42\\n","n":-0}\t',
    '{"s":"first","s":"last","n":1,"n":null}',
    '{"s":1,"n":"1"}',
    '{"s":true,"n":true}',
    '{"s":1.5,"n":{"n":1}}',
    '{"s":1e300,"n":[1]}',
    '{"s":{"s":"a"}}',
    '{"s":""}',
    '{"S":"a","N":1}',
    '{"s":["a"],"n":1.0}',
    '{"n":1e2,"deep":{"s":"a","s":"b"}}',
    '{"n":9223372036854775807}',
    '{"n":9223372036854775808}',
    '[{"s":"a"}]',
    *[
        "{}",
        "[]",
        "",
        "7",
        '"a"',
        "null",
        "{'s':'a'}",
        '{"s":"a",}',
        '{"n":NaN}',
        '{"n":01}',
    ],
    *[
        '{"s":"a"} x',
        '{"s":"a"}{}',
        '{"s":"a"},1',
        '{"s":"a"}]',
        '{"s":"a"},0] x',
        '{"s":"a\tb"}',
    ],
]


def mutate_texts(texts, count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(texts)
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *'{}[],:"\\ 1.-e']) + text[
            pos + rng.randrange(2) :
        ]


def parse_json_or_none(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def expected_row(text):
    value = parse_json_or_none(text)
    fields = value if isinstance(value, dict) else {}
    s, n = fields.get("s"), fields.get("n")
    is_integer = type(n) is int and -(2**63) <= n < 2**63
    return (
        text,
        isinstance(value, dict),
        isinstance(value, (dict, list)),
        s if isinstance(s, str) else None,
        n if is_integer else None,
    )


def test_matches_strict_json_parser(spark):
    texts = [
        *JSON_SAMPLES,
        *mutate_texts([text for text in JSON_SAMPLES if "\\ud" not in text], 5000),
    ]
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    parsed_df = with_json(
        with_json(df, col("text"), "object"), col("text"), "any", arrays=True
    )
    actual_df = parsed_df.select(
        "text",
        isnotnull("object"),
        isnotnull("any"),
        get_string_field(col("object"), "s"),
        get_integer_field(col("object"), "n"),
    )
    assert_rows(actual_df, map(expected_row, texts))


def test_extracts_fields_from_large_or_deeply_nested_json(spark):
    large_fields = [
        f'"x":{"9" * 5000}',
        f'"x":0.{"9" * 1001}',
        f'"x":{"[" * 1000}{"]" * 1000}',
        f'"x":{"[" * 100_000}{"]" * 100_000}',
        f'"{"k" * 50_001}":1',
        f'"x":"{"v" * 20_000_001}"',
    ]
    texts = [
        f'{{"s":"é","n":30,{field}{end}'
        for field in large_fields
        for end in ("}", ",}")
    ]
    texts += [
        f'{{"s":"é","n":{"9" * 1001}}}',
        f'{{{large_fields[0]},"n":NaN}}',
        f"{{{large_fields[0]}}} x",
    ]
    df = create_local_dataframe(spark, list(enumerate(texts)), "at int, text string")
    json_col = col("object")
    actual_df = with_json(df, col("text"), "object").select(
        "at",
        isnotnull(json_col),
        get_string_field(json_col, "s"),
        get_integer_field(json_col, "n"),
    )
    valid_row = (True, "é", 30)
    malformed_row = (False, None, None)
    expected = [valid_row, malformed_row] * len(large_fields) + [
        (True, "é", None),
        malformed_row,
        malformed_row,
    ]
    assert_rows(actual_df, [(i, *row) for i, row in enumerate(expected)])


def test_parses_json_once_for_filter_and_projection(spark):
    parsed_df = with_json(spark.range(3), col("id").cast("string"), "object")
    name = get_string_field(col("object"), "name")
    assert (
        get_physical_plan(parsed_df.where(name == "a").select(name)).count("parseJson")
        == 1
    )
