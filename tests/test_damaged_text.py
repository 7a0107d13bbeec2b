"""Fuzz tests comparing the text parsers with plain Python on randomly mutated synthetic input."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from macrofolio.functions import dates, numbers
from macrofolio.operators.frames import create_literal_df
from macrofolio.quality.drift import profile_document_fields
from macrofolio.sources.documents import decode_documents, landed_projects
from macrofolio.sources.schemas import PROJECT_DOCUMENTS
from tests.support import DEFAULT_LOADED_AT, assert_rows_equal

YEAR_FIRST_DATES = (
    "2020-02-29",
    "2021/1/31 7:05Z",
    "1999-12-01T23:59:58.25",
    "2001-1-1 0:00+02:00",
)
DOCUMENTS = (
    '{"oper_num":"P:1.5,","sts_cd":-0.50e1,"oper_nm":[1.0,{"a":null}],"x":true}',
    '{"sts_cd": {"a": "\\"", "b": 10}, "oper_num": "\\u00f1", "oper_nm": 12}',
    '{"oper_nm":"a"}',
)
JSON_FRAGMENTS = (*'{}[]",:\\ \n0-.e1', "null", "},{", '],"items":[', ',"sts_cd":2.50')
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def mutate_strings(
    originals: Sequence[str], fragments: Sequence[str], count: int = 6000
) -> list[str]:
    """Return distinct variants with up to two random substitutions, insertions or deletions."""
    rng, variants = random.Random(0), set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def as_number(text: str) -> float | None:
    with suppress(ValueError):
        return float(text.replace("_", "x"))


def parse_datetime_strict(text: str, *formats: str) -> datetime | None:
    """Parse with ``strptime``, but reject the extra internal spaces it normally tolerates."""
    text = text.strip()
    for fmt in () if re.search("[-/ ] ", text) else formats:
        with suppress(ValueError):
            return datetime.strptime(text, fmt)
    return None


def as_year_first(text: str) -> datetime | None:
    text = re.sub(r"(:[\d.]*\d)(Z|[+-]\d\d?(:?\d\d?)?) *$", r"\1", text)
    time_formats = [
        "",
        *(f"{sep}%H:%M{seconds}" for sep in " T" for seconds in ("", ":%S", ":%S.%f")),
    ]
    return parse_datetime_strict(
        text,
        *(
            date_fmt + time_fmt
            for date_fmt in ("%Y-%m-%d", "%Y/%m/%d")
            for time_fmt in time_formats
        ),
    )


@pytest.mark.parametrize(
    ("read", "plainly", "texts"),
    [
        (
            numbers.parse_number,
            as_number,
            mutate_strings(
                ["12.5", "-.5e+3", "NaN", "Infinity", "inf"], "019.,+-eEdfx_ \t"
            ),
        ),
        (
            dates.parse_year_first,
            as_year_first,
            mutate_strings(YEAR_FIRST_DATES, "01369+-/:. TZx"),
        ),
        (
            dates.parse_month_first_12h,
            lambda text: parse_datetime_strict(text, "%m/%d/%Y %I:%M:%S %p"),
            mutate_strings(
                ["12/31/2020 12:12:12 AM", "2/8/2021 1:05:09 pm"], "01239/: APM"
            ),
        ),
    ],
    ids=["number", "year first", "twelve hours"],
)
def test_parser_matches_python_reference(spark, read, plainly, texts):
    expected = [(text, plainly(text)) for text in texts]
    assert 100 < sum(value is not None for _, value in expected) < len(expected) - 100
    input_df = create_literal_df(spark, zip(texts), "text string").repartition(1)
    assert_rows_equal(input_df.select("text", read(col("text"))), expected)


@pytest.fixture(scope="module")
def feed(spark):
    """Return mutated documents and the JSON objects Python parses from them, by ``record_id``."""
    rows = [
        (record_id, body, DEFAULT_LOADED_AT)
        for record_id, body in enumerate(mutate_strings(DOCUMENTS, JSON_FRAGMENTS))
    ]
    parsed_by_id = {}
    for record_id, body, _ in rows:
        with suppress(ValueError):
            if isinstance(value := json.loads(body), dict):
                parsed_by_id[record_id] = value
    return create_literal_df(spark, rows, PROJECT_DOCUMENTS.schema), parsed_by_id


def test_ingests_only_well_formed_documents_and_preserves_values(feed):
    documents_df, parsed_by_id = feed
    landed_by_id = {
        row.record_id: row
        for row in landed_projects(decode_documents(documents_df)).collect()
    }
    assert landed_by_id.keys() == parsed_by_id.keys()
    for record_id, fields in parsed_by_id.items():
        for name in ("oper_num", "oper_nm", "sts_cd"):
            expected = fields.get(name)
            text = landed_by_id[record_id][name]
            assert expected == (
                text if isinstance(expected, str | None) else json.loads(text)
            )


def test_profiled_field_types_match_python_reference(feed):
    documents_df, parsed_by_id = feed
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for fields in parsed_by_id.values()
        for name, value in fields.items()
    )
    profile_rows = (
        profile_document_fields(documents_df).filter("json_type != 'missing'").collect()
    )
    assert {
        (row.field, row.json_type): row.documents for row in profile_rows
    } == expected
