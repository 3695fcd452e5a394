"""Blocks of consecutive ids. Rows that arrive together mostly have ids close to
each other, so a load that reads and writes only the blocks its rows name costs
what these rows cost, however much is stored."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block holds 2 to this power ids. Stored tables are split by it: they must be built anew when it changes.
BLOCK_BITS = 20
#: More separate ranges than this are not worth testing one by one.
MAX_RANGES = 100


def block_of(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), BLOCK_BITS)


def named_blocks(rows: DataFrame, key: str) -> list[int]:
    """The blocks that hold the keys of ``rows``, in order; NULL keys have none."""
    found = rows.where(F.col(key).isNotNull()).select(block_of(key).alias("block")).distinct().collect()
    return sorted(r.block for r in found)


def within_blocks(key: str, blocks: list[int]) -> Column:
    """Whether a key may lie in the sorted ``blocks``: a few ranges, which Parquet
    scans can skip files by. With too many ranges, one range spans them all."""
    starts = [b for b in blocks if b - 1 not in set(blocks)] if len(blocks) <= MAX_RANGES else blocks[:1]
    ends = [b for b in blocks if b + 1 not in set(blocks)] if len(blocks) <= MAX_RANGES else blocks[-1:]
    ranges = [F.col(key).between(a << BLOCK_BITS, (b + 1 << BLOCK_BITS) - 1) for a, b in zip(starts, ends)]
    return reduce(or_, ranges, F.lit(False))
