"""A fixed-size membership filter to prune wide rows before a shuffle or expensive expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from macrofolio.sources.scratch import checkpoint

_SLOT_BITS = 20


class BitmapFilter:
    """A bitmap of hashed keys (a single-hash Bloom filter) that uses only built-in expressions.

    It has at most 2^20 rows of 64 bits regardless of the key count, so it is safe to broadcast.
    There are no false negatives. False positives do occur, and beyond about fifty million keys
    most non-members match, so matches must still be verified exactly.
    """

    def __init__(self, rows: DataFrame, key: str):
        slot, bit = _hash_to_slot_and_bit(col(key))
        masks = rows.groupBy(slot.alias("_slot")).agg(bit_or(bit).alias("_mask"))
        self._masks = broadcast(checkpoint(masks))

    def mark(self, rows: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the row's key may be in the filter."""
        slot, bit = _hash_to_slot_and_bit(col(key))
        matches = coalesce("_mask", lit(0)).bitwiseAND(bit) != 0
        marked = rows.join(self._masks, slot == col("_slot"), "left").withColumn(
            flag_col, matches
        )
        return marked.drop("_slot", "_mask")

    def sift(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(rows, key, "_passes").filter("_passes").drop("_passes")


def _hash_to_slot_and_bit(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 64 - _SLOT_BITS), bit
