"""Tests for URL filtering rules and the digest array. All hosts and rules are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark import SparkFiles

from macrofolio.errors import InvalidInputError
from macrofolio.llm.digest_array import DigestArray
from macrofolio.llm.queries import URL_RULES, url_verdicts
from macrofolio.llm.url_filter import apply_url_rules
from macrofolio.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_spec, assert_rows_equal, plan_of

RULES = [
    *URL_RULES,
    ("ADS.test", None, "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/é🙂", "block"),
    (None, "/", "block"),
]
DEEPLY_NESTED_HOST = "a." * 20_000 + "example.com"
CASES = [
    ("http://example.com/en/1?x#y", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "HTTP://A.WWW.Example.COM/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://É.net/fr/\nx#/y", "É.net", "/fr/\nx", "net/fr/", "block"),
    ("ftp://x.ads.test", "x.ads.test", "", "ads.test", "block"),
    ("http://both.test/", "both.test", "/", "both.test/", "block"),
    ("http://a.tie.test/é🙂!", "a.tie.test", "/é🙂!", "a.tie.test/", "allow"),
    ("http://b.tie.test/é🙂!", "b.tie.test", "/é🙂!", "tie.test/é🙂", "block"),
    (
        f"http://{DEEPLY_NESTED_HOST}/en/",
        DEEPLY_NESTED_HOST,
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules_df(spark, rules):
    return create_literal_df(spark, rules, "host string, path string, verdict string")


def make_pages_df(spark, urls):
    return create_literal_df(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )


def test_applies_longest_matching_rule_without_shuffle(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in CASES * 2]), "host rule verdict"
    )
    result_df = apply_url_rules(pages_df, make_rules_df(spark, RULES))
    assert plan_of(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(result_df)
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )


def test_handles_empty_rules_or_pages(spark):
    result_df = apply_url_rules(
        make_pages_df(spark, ["http://a.test/"]),
        make_rules_df(spark, []),
        default="block",
    )
    assert_rows_equal(result_df.select("rule", "verdict"), [(None, "block")])
    assert (
        apply_url_rules(make_pages_df(spark, []), make_rules_df(spark, RULES)).collect()
        == []
    )


@pytest.mark.parametrize(
    "rule", [("a/b", "/", "block"), ("a", "b", "block"), ("a", "/", None)]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(InvalidInputError):
        apply_url_rules(make_pages_df(spark, []), make_rules_df(spark, [rule]))


@pytest.mark.parametrize("file_bytes", [200_000, 1 << 30])
@pytest.mark.parametrize("digest_bits", [10, 64])
def test_resolves_digest_collisions_by_key(spark, digest_bits, file_bytes):
    entries_df = spark.range(0, 120_000, 2).selectExpr(
        "'kéy' || id as key", "string(id) as value"
    )
    index = DigestArray.build(entries_df, 1 << 30, digest_bits, file_bytes)
    assert all(
        os.path.getsize(SparkFiles.get(name)) < 2 * file_bytes for name in index.files
    )
    assert index.get([]).to_pylist() == []
    lookup_ids = range(0, 130_000, 37)
    expected = [str(n) if n % 2 == 0 and n < 120_000 else None for n in lookup_ids]
    assert index.get([f"kéy{n}" for n in lookup_ids]).to_pylist() == expected


def test_lookup_handles_empty_digest_ranges(spark):
    entries_df = create_literal_df(
        spark, [("a", "1"), ("", "\n"), ("c", "")], "key string, value string"
    )
    index = DigestArray.build(entries_df, 1 << 30, file_bytes=5)
    assert index.get(["c", "b", "", "a", "c"]).to_pylist() == ["", None, "\n", "1", ""]


def test_rejects_index_exceeding_size_limit(spark):
    with pytest.raises(InvalidInputError):
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, RULES), max_index_bytes=100
        )


def test_url_verdicts_match_sql_spec(spark, medium_source):
    assert_matches_spec(
        url_verdicts(spark, medium_source), medium_source, "url_verdicts"
    )
