"""Delete passages that an earlier document already holds, by aligning lines.

Documents meet through the hashes of passages: runs of lines that are just long
enough. Each later document is aligned with the first holder of each of its passages by
patience diff, and common blocks of enough words are deleted from it. The first copy of
a passage always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.shingles import mix
from tidemart.llm.tables import SPACE, read_table
from tidemart.session import cut_lineage

#: Words a common block needs before it is deleted.
BLOCK_WORDS = 20
#: Parts into which the documents of one passage are dealt.
SALTS = 16
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))


def patience_blocks(old: list[int], new: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks of two sequences as (start in old, start in new, length).

    Items that stand once on either side anchor the alignment: of these, the
    longest run in the same order counts. Blocks grow from anchors over equal
    neighbours, repeated items included.
    """
    once_old, once_new = Counter(old), Counter(new)
    at_new = {x: k for k, x in enumerate(new) if once_new[x] == 1}
    pairs = [(k, at_new[x]) for k, x in enumerate(old) if once_old[x] == 1 and x in at_new]
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for n, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        back.append(piles[k - 1] if k else -1)
        tops[k:k + 1], piles[k:k + 1] = [b], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(pairs[n])
        n = back[n]
    blocks: list[tuple[int, int, int]] = []
    end_old = end_new = 0
    for a, b in reversed(chain):
        if a < end_old or b < end_new:
            continue  # an earlier block has grown over it
        start_a, start_b = a, b
        while start_a > end_old and start_b > end_new and old[start_a - 1] == new[start_b - 1]:
            start_a, start_b = start_a - 1, start_b - 1
        end_old, end_new = a + 1, b + 1
        while end_old < len(old) and end_new < len(new) and old[end_old] == new[end_new]:
            end_old, end_new = end_old + 1, end_new + 1
        blocks.append((start_a, start_b, end_old - start_a))
    return blocks


def repeated_blocks(old: list[int], new: list[int], words: list[int], block_words: int) -> list[tuple[int, int]]:
    """Blocks of ``new`` that stand in ``old`` too, as (first line, end), of ``block_words`` or more.

    Patience diff finds the blocks that keep their order. What it leaves is aligned again
    until no block is found; that gives passages that have moved. Passages without a
    line that stands once are found last, as runs of equal lines.
    """
    rest, blocks = list(new), []
    while True:
        found = [(b, b + n) for _, b, n in patience_blocks(old, rest) if sum(words[b:b + n]) >= block_words]
        for start, end in found:
            rest[start:end] = [None] * (end - start)
        blocks += found
        if not found:
            break
    held = set(old) & set(rest)
    if sum(w for x, w in zip(rest, words) if x in held) < block_words:
        return blocks
    order = np.argsort(old, kind="stable")
    keys, first = np.unique(np.array(old)[order], return_index=True)
    places = dict(zip(keys.tolist(), np.split(order, first[1:])))
    ends, run, at, longest = np.r_[0, np.cumsum(words)], np.zeros(len(old) + 1, np.int64), np.zeros(0, np.int64), []
    for x in rest:  # run[k + 1]: equal lines up to this one and line k of the older text
        now = places[x] if x in held else np.zeros(0, np.int64)
        length = run[now] + 1
        run[at + 1] = 0
        run[now + 1] = length
        at = now
        longest.append(int(length.max(initial=0)))
    last = len(rest)
    for k in reversed(range(len(rest))):
        start = k + 1 - longest[k]
        if k < last and ends[k + 1] - ends[start] >= block_words:
            blocks.append((start, k + 1))
            last = start
    return blocks


def _passage_hashes(lists: pa.ListArray, words: np.ndarray, block_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the shortest passage from it on that has ``block_words``: its text and hash."""
    lines = lists.flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    so_far = np.r_[0, np.cumsum(words)]
    end = np.searchsorted(so_far, so_far[:-1] + block_words)
    start = np.flatnonzero(end <= len(lines))
    start = start[owner[start] == owner[end[start] - 1]]
    power, back = (np.cumprod(np.r_[np.uint64(1), np.full(len(lines), x)]) for x in (_PRIME, _INVERSE))
    total = np.r_[np.uint64(0), np.cumsum(mix(lines) * power[:-1])]
    return owner[start], mix((total[end[start]] - total[start]) * back[start])  # lines count by their place in the passage


def _lines_of(docs: DataFrame) -> DataFrame:
    """All rows, numbered, with the hashes and words of their lines."""
    lines = F.split("text", "\n")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"), F.when(
        F.col("doc_id").isNotNull(), F.transform(lines, lambda x: F.xxhash64(F.trim(x)))).alias("lines"), F.transform(
        lines, lambda x: F.size(F.filter(F.split(x, SPACE), lambda w: w != ""))).alias("words"))
    return cut_lineage(rows, "lines")


def repeated_passages(rows: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each ``row`` that repeats an earlier document, its ``blocks`` of repeated lines.

    Every passage leads to the first document that holds it, and the two are aligned.
    """
    known = rows.where("lines is not null").select("row", F.col("doc.doc_id").alias("doc_id"), "lines", "words")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found = _passage_hashes(batch.column(2), batch.column(3).flatten().to_numpy(), block_words)
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(owner)) for k in (0, 1)), pa.array(found.view(np.int64))],
                                             names=["row", "doc_id", "hash"])

    held = known.mapInArrow(passages, "row long, doc_id long, hash long").distinct()
    holders = (held.groupBy("hash").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.max("doc_id").alias("last"))
               .where("first.doc_id < last"))
    # a passage may stand in a large part of all documents: its holder is sent to several tasks
    salt = F.pmod("row", F.lit(SALTS)).cast("int").alias("salt")
    every = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    pairs = (held.select("*", salt).join(holders.select("hash", "first", every), ["hash", "salt"])
             .where("first.doc_id < doc_id").select("row", F.col("first.row").alias("earlier")).distinct())
    aligned = (pairs.join(known.select(F.col("row").alias("earlier"), F.col("lines").alias("old")), "earlier")
               .join(known.select("row", "lines", "words"), "row").select("row", "old", "lines", "words"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *block) for row, old, new, words in zip(*(c.to_pylist() for c in batch.columns))
                     for block in repeated_blocks(old, new, words, block_words)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)],
                                             names=["row", "start", "end"])

    return (aligned.mapInArrow(align, "row long, start long, end long")
            .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("blocks")))


def delete_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted, and ``n_deleted`` lines counted.

    "Earlier" means a smaller ``doc_id``. Texts without repeated passages stay
    as they are; one that is a whole copy becomes empty. NULL texts and rows
    without id stay untouched, and rows that repeat an id do not count as
    earlier than each other. Empty tables stay empty. Further columns are kept, but for
    one named ``n_deleted``.
    """
    rows = _lines_of(docs)
    joined = rows.join(repeated_passages(rows, block_words), "row", "left")
    lines = F.split("doc.text", "\n")
    left = F.filter(lines, lambda x, k: ~F.exists("blocks", lambda b: (b["start"] <= k) & (k < b["end"])))
    changed = F.col("blocks").isNotNull()
    text = F.when(changed, F.array_join(left, "\n")).otherwise(F.col("doc.text"))
    deleted = F.when(changed, F.size(lines) - F.size(left)).otherwise(0)
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_deleted"],
                         deleted.alias("n_deleted"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    return delete_repeated_lines(read_table(spark, root, "documents"))
