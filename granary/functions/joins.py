"""Join helpers."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is copied to every executor.
BROADCAST_MAX_ROWS = 1_000_000
# Size of the bitmap that stands for a set of keys: 2 MB, however many keys there are.
KEY_BITS = 24


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a count shows at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``max_rows`` rows, else ``df`` unchanged.

    A broadcast lookup side also removes join-key skew on the other side (a
    hot article's rows are not gathered in one task); beyond the limit the
    join shuffles and adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def rows_with_keys(table: DataFrame, keys: DataFrame, on: list[str], bits: int = KEY_BITS,
                   others: bool = False) -> DataFrame:
    """Rows of ``table`` whose columns ``on`` may be among ``keys``, found where they lie: nothing of it is shuffled.

    No row with such a key is missed. A few others stay as well, more of them the
    more keys there are, since only a bitmap of ``2**bits`` bits with one per key is
    sent to the executors. As in a join, NULL matches nothing. With ``others``, the
    remaining rows of ``table`` are returned instead, none of which has such a key.
    """
    place = F.xxhash64(*on).bitwiseAND((1 << bits) - 1) + 1
    pieces = keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    filled = reduce(and_, (F.col(name).isNotNull() for name in on))
    if not others:
        table = table.where(filled)
    bit = F.bitmap_bit_position("_place").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, bit.bitwiseAND(7)).bitwiseAND(1) == 1
    match = (F.bitmap_bucket_number("_place") == F.col("_piece")) & is_set
    return (table.withColumn("_place", place)
            .join(F.broadcast(pieces), match & filled if others else match, "left_anti" if others else "left_semi")
            .drop("_place"))
