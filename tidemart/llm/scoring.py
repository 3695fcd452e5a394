"""Score documents with a context-tree model of bytes, beside a word-count baseline.

Both models keep every count, so they grow with the texts and stay distributed:
groups of texts send their distinct words and byte sequences, and get what the
whole corpus says about just these back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.context_tree import ContextTree, Trunk, add_up, branch_of, branch_sums, grams_of
from tidemart.llm.tables import read_table
from tidemart.session import cut_lineage

#: Text bytes of a group that shares its look-ups, and of a slice in memory.
GROUP_BYTES, SLICE_BYTES = 12 << 20, 4 << 20

SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double, bits_per_byte double")


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts, and the number in each."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = words.flatten()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    return flat.filter(pa.array(real)), np.bincount(owner[real], minlength=len(texts))


def _as_bytes(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the model codes: words with a blank between and a line end after each text."""
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), words)
    lines = pc.binary_join_element_wise(pc.binary_join(lists, " "), "\n", "")
    starts = np.r_[0, np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False))]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "")
    return np.frombuffer(joined[0].as_buffer(), np.uint8), starts[:-1]


def _cut(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE_BYTES`` each."""
    bounds = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1, len(sizes)]
    return ((a, b) for a, b in zip(bounds[:-1], bounds[1:]) if b > a)


def _text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy(zero_copy_only=False)


def _distinct_grams(texts: pa.Array) -> tuple[np.ndarray, list[tuple]]:
    """Sorted byte sequences of all texts. For each slice of texts also its range, where its
    texts start, its own sequences' places among all, and each byte's place among its own."""
    slices = []
    for a, b in _cut(_text_sizes(texts)):
        data, starts = _as_bytes(*_tokens(texts[a:b]))
        coded = pa.array(grams_of(data, starts)).dictionary_encode()
        slices.append((a, b, starts, coded.dictionary.to_numpy(), coded.indices.to_numpy()))
    distinct = np.unique(np.concatenate([s[3] for s in slices]))
    return distinct, [(a, b, starts, np.searchsorted(distinct, grams), at) for a, b, starts, grams, at in slices]


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted word hashes, each token's place among them, tokens per text and their texts."""
    words, counts = _tokens(texts)
    coded = pc.dictionary_encode(words)
    names = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashed = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    hashes, place = np.unique(hashed, return_inverse=True)
    return hashes, place[coded.indices.to_numpy(zero_copy_only=False)], counts, np.repeat(np.arange(len(texts)), counts)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in column])


def ask_shards(grouped: DataFrame, shards: int) -> DataFrame:
    """For each ``chunk`` and ``shard``, the chunk's distinct words and byte sequences that
    the shard counts, with how often training texts of the chunk hold them."""
    sent = pa.schema([("chunk", pa.int32()), ("shard", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()),
                      ("grams", pa.binary()), ("gram_counts", pa.binary())])

    def send(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts, learned = table.column("text").chunk(0), ~table.column("held_out").to_numpy()
        hashes, place, _, owner = _distinct_words(texts)
        n = np.bincount(place, learned[owner], len(hashes)).astype("<u4")
        # shards are ranges of hashes, so parts in shard order are in hash order
        bounds = np.searchsorted(hashes, np.array([(k << 64) // shards for k in range(shards)], np.uint64))
        parts = list(zip(bounds, [*bounds[1:], len(hashes)]))

        grams, slices = _distinct_grams(texts)
        seen = np.zeros(len(grams), "<u4")
        for a, b, starts, own, at in slices:
            sizes = np.diff(np.r_[starts, len(at)])
            seen[own] += np.bincount(at, np.repeat(learned[a:b], sizes), len(own)).astype("<u4")
        branch = branch_of(grams, shards)
        order = np.argsort(branch, kind="stable")
        cuts = np.searchsorted(branch[order], np.arange(1, shards))
        return pa.Table.from_arrays([
            pa.array([table.column("chunk")[0].as_py()] * shards, pa.int32()), pa.array(range(shards), pa.int32()),
            pa.array([hashes[a:b].astype("<u8").tobytes() for a, b in parts], pa.binary()),
            pa.array([n[a:b].tobytes() for a, b in parts], pa.binary()),
            pa.array([g.astype("<u8").tobytes() for g in np.split(grams[order], cuts)], pa.binary()),
            pa.array([c.tobytes() for c in np.split(seen[order], cuts)], pa.binary())], schema=sent)

    return grouped.groupBy("chunk").applyInArrow(
        send, "chunk int, shard int, words binary, counts binary, grams binary, gram_counts binary")


def _learned(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A shard's byte sequences that training texts hold, with their counts."""
    grams, counts = _joined(table.column("grams"), "<u8"), _joined(table.column("gram_counts"), "<u4")
    return add_up(grams[counts > 0], counts[counts > 0].astype(np.int64))


def learn_trunk(asked: DataFrame) -> Trunk:
    """The short contexts of the tree, from what its branches add up to."""
    names = ["keys", "zeros", "ones", "weights"]

    def add(table: pa.Table) -> pa.Table:
        sums = branch_sums(*_learned(table))
        return pa.table({n: pa.array([x.astype(k).tobytes()], pa.binary())
                         for n, x, k in zip(names, sums, ("<u8", "<i8", "<i8", "<f8"))})

    found = (asked.select("shard", "grams", "gram_counts").groupBy("shard")
             .applyInArrow(add, ", ".join(f"{n} binary" for n in names)).toArrow())
    kinds = ("<u8", "<i8", "<i8", "<f8")
    return Trunk(tuple(np.concatenate([np.zeros(0, k), *(np.frombuffer(x.as_py(), k) for x in found.column(n))])
                       for n, k in zip(names, kinds)))


def answer_chunks(asked: DataFrame, trunk: Trunk) -> DataFrame:
    """For each ``chunk`` and ``shard``, the training counts of the words asked for
    (``totals``) and the log10 probabilities of the byte sequences (``scores``).

    ``known`` and ``tokens`` describe the shard's whole vocabulary and stand in one
    row of each shard.
    """
    back = pa.schema([("chunk", pa.int32()), ("shard", pa.int32()), ("totals", pa.binary()), ("scores", pa.binary()),
                      ("known", pa.int64()), ("tokens", pa.int64())])
    shared = asked.sparkSession.sparkContext.broadcast(trunk)

    def parts(values: np.ndarray, sizes: list[int]) -> pa.Array:
        return pa.array([p.tobytes() for p in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())

    def answer(table: pa.Table) -> pa.Table:
        length = lambda name: [len(x.as_py()) // 8 for x in table.column(name)]
        distinct, place = np.unique(_joined(table.column("words"), "<u8"), return_inverse=True)
        sums = np.bincount(place, _joined(table.column("counts"), "<u4"), len(distinct)).astype("<i8")
        grams, at = np.unique(_joined(table.column("grams"), "<u8"), return_inverse=True)
        scores = ContextTree.branch(shared.value, *_learned(table)).log10(grams).astype("<f8")
        first = lambda x: pa.array([int(x), *[0] * (len(table) - 1)], pa.int64())
        return pa.Table.from_arrays([
            table.column("chunk"), table.column("shard"), parts(sums[place], length("words")),
            parts(scores[at], length("grams")), first((sums > 0).sum()), first(sums.sum())], schema=back)

    return asked.groupBy("shard").applyInArrow(
        answer, "chunk int, shard int, totals binary, scores binary, known long, tokens long")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text under the context tree (``score``).

    Both models learn from the texts where ``held_out`` is false. ``base_score``
    adds up log10((c + 1) / (N + V + 1)) over a text's words and its end, where
    ``c`` counts the word in training, ``N`` all training tokens and ``V`` the
    distinct ones. ``bits_per_byte`` is the code length that the tree gives.

    NULL texts count as empty: they have the end token only. Repeated rows are
    scored alike, and each counts in training. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text") + 1).alias("all"), F.count_if(~F.col("held_out")).alias("texts")).first()
    groups = (size["all"] or 0) // GROUP_BYTES + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")
    grouped = rows.select(chunk.alias("chunk"), "doc_id", "text", "held_out")
    asked = cut_lineage(ask_shards(grouped, groups), "asked-counts")
    answers = cut_lineage(answer_chunks(asked, learn_trunk(asked)), "answers")
    counted = answers.agg(F.sum("known").alias("known"), F.sum("tokens").alias("tokens")).first()
    tokens = (counted.tokens or 0) + size.texts
    log_all = float(np.log10(tokens + (counted.known or 0) + (size.texts > 0) + 1))
    log_end = float(np.log10(size.texts + 1)) - log_all
    ends_known = int(size.texts > 0)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts, found = texts.combine_chunks(), found.sort_by("shard")
        column = texts.column("text").chunk(0)
        _, place, counts, owner = _distinct_words(column)
        total = _joined(found.column("totals"), "<i8")[place]
        add = lambda x: np.bincount(owner, x, len(column))
        tree_score, coded = np.zeros(len(column)), np.zeros(len(column))
        grams, slices = _distinct_grams(column)
        by_gram = np.empty(len(grams))
        by_gram[np.argsort(branch_of(grams, groups), kind="stable")] = _joined(found.column("scores"), "<f8")
        for a, b, starts, own, at in slices:
            tree_score[a:b] = np.add.reduceat(by_gram[own][at], starts)
            coded[a:b] = np.diff(np.r_[starts, len(at)])
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
            "n_tokens": pa.array(counts + 1, pa.int64()),
            "n_known": pa.array(add(total > 0).astype(np.int64) + ends_known),
            "train_tokens": pa.array(np.full(len(column), tokens), pa.int64()),
            "base_score": pa.array(add(np.log10(total + 1) - log_all) + log_end),
            "score": pa.array(tree_score), "bits_per_byte": pa.array(-tree_score / np.log10(2) / coded)})

    return (grouped.groupBy("chunk").cogroup(answers.select("chunk", "shard", "totals", "scores").groupBy("chunk"))
            .applyInArrow(score, SCORES))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; those whose id leaves 2 by CRC-32 modulo 7 are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, root, "documents"), held_out)
