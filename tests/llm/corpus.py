"""Helpers for small test corpora. All test texts, languages and insults are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from macrofolio.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ei ung ch ge ver keit ü zu ie".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12345 !?",
    "one",
    "ONE",
    "Straße ΣΑΣ İstanbul é ́x",
    "it's 20,24 we'll\xa0go　on\x1c\x85now\x00",
    "日本語のテキスト 🙂🙂 \U000e0001",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "a" * 5001,
    "!" * 777 + "ababab" * 300,
]


def generate_text(seed: Hashable, num_words: int, lang: str = "en") -> str:
    """Generate random words of two to four syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from sequences of :func:`make_document` arguments."""
    return create_literal_df(
        spark, [make_document(*row) for row in rows], DOCUMENT_SCHEMA
    )


def edge_case_rows() -> list[tuple]:
    """Return edge cases: unusual and long texts, nulls in every column, a duplicate row and ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, generate_text("long", 60_000)),
        (None, generate_text("nameless", 30)),
        (None, None, None, None),
        (1101, generate_text("unlabelled", 30), None, None),
        *[(1102, generate_text("repeated", 30))] * 2,
        (1103, generate_text("first", 30)),
        (1103, generate_text("second", 30)),
    ]


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus some with edge-case names or types."""
    extra_cols = {
        name: lit("extra") for name in [*names.split(), "dotted.name", "row", "_salt"]
    }
    return df.withColumns(extra_cols | {"tags": create_map(lit("kind"), lit("extra"))})


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
