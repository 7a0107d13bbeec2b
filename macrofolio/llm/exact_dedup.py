"""Exact duplicates by progressive refinement, in built-in expressions only.

Texts are grouped by length; those that share a length, by a hash of their beginning; and only
those that share that too are normalized and hashed in full. The first two steps shuffle one
number per group. Their outcome comes back to the texts through a :class:`Sieve`, so that no text
has to be moved to learn that it is unique.

Both operators read ``doc_id`` and ``text``. A null text equals an empty one, texts of any length
are compared whole, and an empty table gives an empty result. A null id ranks below all others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from macrofolio.llm.salting import attach, add_partition_salt
from macrofolio.llm.sieve import BitmapFilter
from macrofolio.sources.scratch import checkpoint


def normalize_for_dedup(text: Column, ignore_case: bool = True) -> Column:
    """A text as it is compared: empty for null, and with A to Z in lower case if so wished."""
    text = coalesce(text, lit(""))
    return translate(text, ascii_uppercase, ascii_lowercase) if ignore_case else text


def mark_copies(
    docs: DataFrame, ignore_case: bool = True, prefix_chars: int = 256
) -> DataFrame:
    """Every row, less its text, with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts, the one with the largest id stays. Repeated rows count in ``group_size`` and
    are all ``kept`` if they bear that id. Input columns with the three names are replaced.
    """
    refined = _with_digests(docs, ignore_case, prefix_chars)
    rows = add_partition_salt(
        refined.select(col("row").dropFields("text").alias("row"), "digest")
    )
    suspects = rows.filter("digest is not null")
    unique = rows.filter("digest is null")
    groups = suspects.groupBy("digest").agg(
        F.max("row.doc_id").alias("largest"), count("*").alias("copies")
    )
    marked = attach(suspects, groups, ["digest"]).unionByName(
        unique, allowMissingColumns=True
    )
    keep_id = coalesce("largest", "row.doc_id")
    verdict = (
        col("row")
        .withField("keep_id", keep_id)
        .withField("group_size", coalesce("copies", lit(1)))
        .withField("kept", keep_id.eqNullSafe(col("row.doc_id")))
    )
    return marked.select(verdict.alias("row")).select("row.*")


def drop_copies(
    docs: DataFrame, ignore_case: bool = True, prefix_chars: int = 256
) -> DataFrame:
    """Exactly one row per text, with all its columns unchanged: the one with the largest id.

    Rows that tie on the id are ranked by their other columns. Each task reduces its own copies
    first, and texts known to be unique are not shuffled at all.
    """
    refined = _with_digests(docs, ignore_case, prefix_chars)
    rank = struct("row.doc_id", xxhash64(col("row").cast("string")))
    suspects = refined.filter("suspect").withColumn("rank", rank)
    winners = suspects.groupBy("digest").agg(max_by("row", "rank").alias("row"))
    return refined.filter("not suspect").select("row.*").union(winners.select("row.*"))


def _with_digests(docs: DataFrame, ignore_case: bool, prefix_chars: int) -> DataFrame:
    """Each ``row``, whether it is a ``suspect`` of having a copy, and if so its ``digest``."""
    text = coalesce("row.text", lit(""))
    length = octet_length(text)
    beginning = normalize_for_dedup(substring(text, 1, prefix_chars), ignore_case)
    rows = docs.select(struct("*").alias("row")).withColumns(
        {"length": length, "prefix": xxhash64(length, beginning)}
    )
    outlines = checkpoint(rows.drop("row"))
    same_length = _build_duplicate_filter(outlines, "length").sift(outlines, "length")
    marked = _build_duplicate_filter(same_length, "prefix").mark(
        rows, "prefix", "suspect"
    )
    digest = unhex(sha2(normalize_for_dedup(text, ignore_case), 256))
    return marked.select("row", "suspect", when(col("suspect"), digest).alias("digest"))


def _build_duplicate_filter(rows: DataFrame, key: str) -> BitmapFilter:
    return BitmapFilter(rows.groupBy(key).count().filter("count > 1"), key)
