import math
import random
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col, format_string, lit

from clickmill.llm.jobs import apply_block_list
from clickmill.llm.queries import URL_RULES
from clickmill.llm.url_filter import (
    Rule,
    UrlModel,
    fit_url_model,
    extract_host,
    judge_urls,
    label_by_rules,
    lexical_features,
    extract_path,
)
from clickmill.models.boosting import TreeSettings
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import has_clashing_columns, generate_text, with_clashing_columns

# All URLs in this module are synthetic.

RULE_SCHEMA = "verdict string, host string, path string"


def make_pages_df(spark, urls):
    return with_clashing_columns(
        create_local_dataframe(spark, [(url,) for url in urls], "url string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.NET/en/a?b/c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "x://net/a\nb://org/fr/": ("net", "/a\nb://org/fr/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = fit_url_model(label_by_rules(make_pages_df(spark, []), URL_RULES))
    classified_rows = judge_urls(
        make_pages_df(spark, [*expected, *expected]), URL_RULES, untrained_model
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected
    assert len(classified_rows) == 2 * len(expected) and all(
        map(has_clashing_columns, classified_rows)
    )


@pytest.mark.parametrize("limits", [None, "nothing_fits"])
def test_rule_table_matches_equivalent_rule_list(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    hosts = [
        "net",
        "Example.NET",
        "badexample.net",
        "a.example.com",
        "é.org",
        "org.",
        "",
    ]
    hosts.append("x." * 20_000 + "example.net")
    paths = ["", "/", "/en", "/en/", "/en/é/b", "/de/?q", "/fr/a"]
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [
        None,
        "",
        "net/",
    ]
    pages_df = make_pages_df(spark, urls + urls[:9])

    rule_list = [
        Rule("block", "example.net", "/en/é"),
        *URL_RULES,
        Rule("block", "org", ""),
    ]
    edge_case_rules = [
        ("allow", "net", "/"),
        ("block", "com", None),
        ("block", "or", "g/fr/"),
    ]
    edge_case_rules += [
        (None, "é.org", "/fr/"),
        ("maybe", "é.org", "/de/"),
        ("block", None, ""),
    ]
    rules_df = with_clashing_columns(
        create_local_dataframe(
            spark, [*map(astuple, rule_list), *edge_case_rules], RULE_SCHEMA
        )
    )
    list_results, table_results = (
        Counter(judge_urls(pages_df, rules, UrlModel(None, 0.0, {})).collect())
        for rules in ([*rule_list, Rule("block", "com")], rules_df)
    )
    assert table_results == list_results
    assert {row.rule for row in table_results} == {
        None,
        "com/",
        *(rule.name for rule in rule_list),
    }


def test_empty_rule_table_labels_no_pages(spark):
    empty_rules_df = create_local_dataframe(spark, [], RULE_SCHEMA)
    assert (
        label_by_rules(
            make_pages_df(spark, ["http://example.net/"]), empty_rules_df
        ).count()
        == 0
    )


def test_handles_skewed_host_with_many_rules_and_pages(spark, tmp_path):
    pages_path, rules_path, output_path = (
        str(tmp_path / name) for name in ("pages", "rules", "target")
    )
    user_paths_df = spark.range(50_000).select(
        format_string("/%d/", "id").alias("path")
    )
    url_col = format_string("http://www.host.example%spost", "path")
    user_paths_df.select(url_col.alias("url")).write.parquet(pages_path)
    literal_cols = {"verdict": lit("block"), "host": lit("host.example")}
    user_paths_df.withColumns(literal_cols).write.parquet(rules_path)
    classified_df = apply_block_list(spark, pages_path, rules_path, output_path)
    matches_own_rule = col("url") == format_string("http://www.%spost", "rule")
    assert classified_df.groupBy("verdict", matches_own_rule).count().collect() == [
        ("block", True, 50_000)
    ]


def test_lexical_features_have_expected_values(spark):
    url, url_col = "http://a-1.b.org/x/22/?p=1&q=&r=%20#s&t", col("url")
    features = lexical_features(url_col, extract_host(url_col), extract_path(url_col))
    row = make_pages_df(spark, [url]).withColumns(features).first()
    assert (row.length, row.host_depth, row.path_depth) == (len(url), 3, 2)
    assert (row.parameters, row.empty_parameters, row.host_hyphens, row.escapes) == (
        3,
        1,
        1,
        1,
    )
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert row.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert row.digit_ratio == 6 / len(url)


def test_model_generalises_to_unseen_urls(spark):
    def make_example(seed):
        rng = random.Random(seed)
        name = generate_text(seed, 1)
        if seed % 4 == 0:
            return f"http://{rng.getrandbits(48):x}.example/go?a={seed}&b=1&c=2", True
        return (
            f"https://{name}.{'test' if seed % 4 == 1 else 'example'}/{name}",
            seed % 4 == 1,
        )

    training_rows = [
        *map(make_example, range(400)),
        (None, True),
        ("http://a.example/", None),
    ]
    labelled_df = create_local_dataframe(
        spark, training_rows, "url string, blocked boolean"
    )
    model = fit_url_model(labelled_df, max_urls=300, settings=TreeSettings(trees=3))
    holdout = dict(map(make_example, range(1000, 1100)))
    edge_case_urls = [None, "", "http://a.example/" + "é1/" * 50_000]
    classified_rows = judge_urls(
        make_pages_df(spark, [*holdout, *edge_case_urls]), [], model
    ).collect()
    assert {row.url: row.verdict == "block" for row in classified_rows[:-3]} == holdout
    assert all(
        0 <= row.block_score <= 1 and row.rule is None for row in classified_rows
    )
    assert judge_urls(make_pages_df(spark, []), URL_RULES, model).count() == 0


def test_model_learns_label_of_every_domain_with_enough_examples(spark):
    rng = random.Random(0)
    blocked_by_host = {f"site{i}.example": rng.random() < 0.5 for i in range(600)}
    examples = [
        (f"http://{host}/{page}", label)
        for host, label in blocked_by_host.items()
        for page in "abcdefghij"
    ]
    examples += [(f"http://rare.example/{page}", True) for page in "abcdefghi"]
    labelled_df = create_local_dataframe(spark, examples, "url string, blocked boolean")
    model = fit_url_model(labelled_df, settings=TreeSettings(trees=3))
    classified_df = judge_urls(
        make_pages_df(spark, [f"http://{host}/k" for host in blocked_by_host]),
        [],
        model,
    )
    verdicts = [(row.host, row.verdict == "block") for row in classified_df.collect()]
    assert sorted(verdicts) == sorted(blocked_by_host.items())
    assert set(model.suffixes) == {
        "1:example",
        "/:",
        *(f"2:{host}" for host in blocked_by_host),
    }
