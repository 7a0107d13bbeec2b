"""Mix sources to target weights with exact word budgets, using only built-in expressions.

Each source's documents are ordered pseudo-randomly by hash. The source is repeated for as many
full epochs as its budget allows, then sampled in hash order until the budget is spent, truncating
at most one document. The running sum is computed per hash range and combined with range offsets,
so no task sorts an entire source. Only keys and sizes are sorted: documents are selected by
comparing their key with their source's cutoff key.

The operators read ``doc_id``, ``text`` and ``source``. ``weights`` has one row per ``source`` with
its ``weight``. Null is a valid source, and sources without a positive weight contribute nothing.
Null or blank texts have no words and are never selected; long texts are counted in full. Null ids
and duplicate rows are treated as regular documents. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from macrofolio.llm.salting import attach, add_partition_salt
from macrofolio.operators.hot_keys import max_splits
from macrofolio.operators.joins import is_broadcastable
from macrofolio.sources.scratch import checkpoint

# In Java regexes, whitespace is the space plus the five characters from tab to carriage return.
_WORD = r"\S+"
_WORD_END = r"(?<=\S)(?=\s)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(_WORD)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each row contributes to the mix, without shuffling any text.

    The total budget is ``share`` times the corpus word count. No source is repeated more than
    ``max_epochs`` times; any shortfall is redistributed to the other sources by weight. Returns
    ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (including repeats)
    and ``source``. Other input columns are ignored.
    """
    sizes = checkpoint(docs.select("doc_id", *_allocation_columns(seed)))
    allocations = _allocate_budgets(sizes, weights, share, max_epochs)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting a row each time it is sampled.

    All input columns are returned unchanged, except in the one row per source that is truncated
    to fit the budget: its ``text`` is shortened and its ``n_chars``, if present, is updated.
    No other text is shuffled, unless there are too many sources to broadcast their cutoffs.
    """
    origin, size, key = _allocation_columns(seed)
    sizes = checkpoint(
        docs.select(origin, size, key).groupBy("origin", "key").sum("size")
    )
    allocations = _allocate_budgets(
        sizes.toDF("origin", "key", "size"), weights, share, max_epochs
    )
    keyed_df = docs.select(struct("*").alias("row"), _source_join_key("source"), key)
    keyed_df = _with_cutoffs(keyed_df.filter(col("row.text").rlike(_WORD)), allocations)

    at_cutoff = col("key").eqNullSafe(col("cut_key"))
    repeats = col("epochs") + when(col("key") < col("cut_key"), 1).otherwise(0)
    full_docs = keyed_df.filter(~at_cutoff).select(
        inline(array_repeat("row", repeats.cast("int")))
    )
    return full_docs.union(_allocate_remainder(keyed_df.filter(at_cutoff)))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name with null last."""
    by_name = col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(by_name)
    sources = checkpoint(partitioned.withColumn("range", spark_partition_id()))
    range_offset = _exclusive_running_sum(
        "count", Window.partitionBy(lit(0)).orderBy("range")
    )
    offsets = (
        sources.groupBy("range").count().select("range", range_offset.alias("earlier"))
    )
    index = (
        col("earlier")
        + row_number().over(Window.partitionBy("range").orderBy(by_name))
        - 1
    )
    weight = get(lit(list(cycle)), (index % len(cycle)).cast("int"))
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def _allocation_columns(seed: int) -> list[Column]:
    # Wrap the source in a struct to make joins on it null-safe.
    return [
        struct("source").alias("origin"),
        word_count(col("text")).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
    ]


def _source_join_key(source_col: str) -> Column:
    """Build a string join key for a source. The key is empty only for the null source."""
    prefixed = concat(lit(":"), col(source_col).cast("string"))
    return coalesce(prefixed, lit("")).alias("source_name")


def _with_cutoffs(df: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add each source's full ``epochs``, its ``cut_key`` and the words left at it (``rest``)."""
    cutoff_candidate = when(col("last_epoch") > 0, struct("key", "last_epoch"))
    cutoffs = checkpoint(
        allocations.groupBy(_source_join_key("origin.source")).agg(
            F.max("epochs").alias("epochs"),
            F.max(cutoff_candidate)["key"].alias("cut_key"),
            F.max(cutoff_candidate)["last_epoch"].alias("rest"),
        )
    )
    if is_broadcastable(cutoffs):
        return df.join(broadcast(cutoffs), "source_name")
    return attach(add_partition_salt(df), cutoffs, ["source_name"])


def _allocate_remainder(cutoff_df: DataFrame) -> DataFrame:
    """Replicate and truncate the rows at each cutoff key, salting to avoid skew from duplicates."""
    size = col("size")
    taken = col("taken")
    salted_keys = ["source_name", "_salt"]
    salted = add_partition_salt(
        cutoff_df.withColumn("size", word_count(col("row.text")))
    )
    offset = _exclusive_running_sum(
        "words", Window.partitionBy("source_name").orderBy("_salt")
    )
    offsets = (
        salted.groupBy(salted_keys)
        .agg(F.sum(size).alias("words"))
        .withColumn("earlier", offset)
    )
    salt_window = Window.partitionBy(salted_keys).orderBy(
        xxhash64(col("row").cast("string"))
    )
    remaining_budget = (
        col("rest") - col("earlier") - _exclusive_running_sum("size", salt_window)
    )
    words = col("epochs") * size + greatest(lit(0), least(size, remaining_budget))
    # Explode to one row per copy, each with the word allocation left after the preceding copies.
    remaining = explode(when(taken > 0, sequence(taken, lit(1), -size))).alias(
        "remaining"
    )
    copies = (
        salted.join(offsets, salted_keys)
        .withColumn("taken", words)
        .select("row", "size", remaining)
    )

    leading_words = F.slice(
        split("row.text", _WORD_END), 1, col("remaining").cast("int")
    )
    truncated_text = array_join(leading_words, "")
    schema = cutoff_df.schema["row"].dataType
    truncated = col("row").withField("text", truncated_text)
    if "n_chars" in schema.names:
        truncated = truncated.withField(
            "n_chars", length(truncated_text).cast(schema["n_chars"].dataType)
        )
    row = when(col("remaining") < size, truncated).otherwise(col("row"))
    return copies.select(row.alias("row")).select("row.*")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running - col(column)


def _allocate_budgets(
    df: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows that have the ``_allocation_columns``.

    Each row is repeated for its source's full ``epochs``, then contributes ``last_epoch`` words.
    """
    # Hash keys are uniform, so their top bits give balanced ranges without sampling.
    range_bits = max_splits(df.sparkSession).bit_length()
    df = df.withColumn("range", shiftright("key", 64 - range_bits))
    ranges = checkpoint(df.groupBy("origin", "range").agg(F.sum("size").alias("words")))
    sources = ranges.groupBy("origin").agg(F.sum("words").alias("source_size"))
    range_offset = _exclusive_running_sum(
        "words", Window.partitionBy("origin").orderBy("range")
    )
    offsets = ranges.withColumn("earlier", range_offset).join(
        _compute_source_targets(sources, weights, share, max_epochs), "origin"
    )

    size = col("size")
    source_size = greatest("source_size", lit(1))
    range_window = Window.partitionBy("origin", "range").orderBy("key", "size")
    preceding_words = col("earlier") + _exclusive_running_sum("size", range_window)
    budget = F.round("target").cast("long")
    epochs = call_function("div", budget, source_size)
    last_epoch = greatest(lit(0), least(size, budget % source_size - preceding_words))
    return df.join(offsets, ["origin", "range"]).withColumns(
        {
            "epochs": epochs,
            "last_epoch": last_epoch,
            "taken": epochs * size + last_epoch,
        }
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale, capped at its capacity.

    Uses water-filling: the scale increases until no further source is exhausted. Each iteration
    collects three scalars to the driver.
    """
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("wish")
    )
    sources = checkpoint(sources.join(source_weights, "origin", "left"))
    weight = greatest(col("wish").cast("double"), lit(0.0))
    capacity = col("source_size") * max_epochs
    scale = 0.0
    while True:
        exhausted = capacity <= weight * scale
        total, capped_words, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(exhausted, capacity).otherwise(0)),
            F.sum(when(~exhausted, weight)),
        ).first()
        if (
            not active_weight
            or (next_scale := (share * total - capped_words) / active_weight) <= scale
        ):
            return sources.withColumn("target", least(capacity, weight * scale)).drop(
                "wish"
            )
        scale = next_scale
