"""Bounded, stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from macrofolio.errors import InvalidInputError
from macrofolio.llm.workers import sanitize_text
from macrofolio.operators.frames import create_literal_df
from macrofolio.sources.scratch import checkpoint

MAX_LABELS = 1000

_LEVELS_PER_HALVING = 8


def sample_per_label(
    df: DataFrame, label_col: str, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts for each label, returning ``label`` and ``text``.

    Each label is limited to ``max_texts`` texts and ``max_bytes`` bytes, and is kept in full if it
    fits. Rows with a null label and individual texts larger than ``max_bytes`` are dropped.
    """
    texts = df.select(col(label_col).alias("label"), sanitize_text())
    return _sample_by_hash(texts, "text", octet_length("text"), max_texts, max_bytes)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``max_ids`` documents per label.

    Labels are sampled first and then broadcast-joined on ``doc_id`` to avoid shuffling any text.
    """
    ids = labels.select(col(label_col).alias("label"), "doc_id")
    sampled_ids = checkpoint(_sample_by_hash(ids, "doc_id", lit(1), max_ids, max_ids))
    matched = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return matched.select("text", col("label").alias(label_col))


def _sample_by_hash(
    df: DataFrame, item_col: str, size: Column, max_items: int, max_size: int
) -> DataFrame:
    """Sample distinct (``label``, ``item_col``) pairs within per-label count and size limits.

    Each item is hashed to a level, with each level about 8% rarer than the one below. A label
    keeps as many of its top levels as fit the limits. The sample is therefore independent of
    partitioning, and no label's rows are sorted or gathered in one place.
    """
    item_hash = xxhash64(item_col)
    uniform = (shiftrightunsigned(item_hash, 11) + 1) / float(1 << 53)
    level = floor(-_LEVELS_PER_HALVING * log2(uniform))
    labelled = df.filter(col("label").isNotNull() & (size <= max_size))
    level_stats = (
        labelled.select("label", level.alias("level"), item_hash, size.alias("size"))
        .distinct()
        .groupBy("label", "level")
        .agg(count("*").alias("items"), F.sum("size").alias("size"))
    )
    window = Window.partitionBy("label").orderBy(desc("level"))
    within_limits = (F.sum("items").over(window) <= max_items) & (
        F.sum("size").over(window) <= max_size
    )
    selected_levels = level_stats.withColumn("fits", within_limits).filter("fits")
    min_levels = selected_levels.groupBy("label").agg(F.min("level").alias("lowest"))
    cutoffs = min_levels.orderBy("label").limit(MAX_LABELS + 1).collect()
    if len(cutoffs) > MAX_LABELS:
        raise InvalidInputError(
            f"there are more than {MAX_LABELS} labels, too many for classes"
        )
    return (
        labelled.join(
            broadcast(create_literal_df(df.sparkSession, cutoffs, min_levels.schema)),
            "label",
        )
        .filter(level >= col("lowest"))
        .select("label", item_col)
        .distinct()
    )
