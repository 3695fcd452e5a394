"""Draw documents that resemble a target text collection.

Words fall into hash buckets, and a bucket's gain says how much more common it is in the
target than in the corpus. Documents are drawn without replacement, in proportion to the
exponential of their summed gains, by adding Gumbel noise and taking the highest scores.

An Aho-Corasick automaton over frequent words reads the texts. Each word in it, between two
delimiters, carries its CRC-32 and its length, so a match gives the bucket without hashing
text again, and the payloads of neighbouring words combine into that of the whole run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.ordering import global_row_number
from tidemart.llm.tables import read_table
from tidemart.session import cut_lineage

BUCKETS = 10_000
#: Words a document needs to be drawn.
LEAST_WORDS = 20
#: Percentage of these documents that is drawn.
DRAWN_PERCENT = 10
SEED = 2024
#: The automaton holds the words that are at least one in so many of all, hence no more than that.
DICTIONARY_WORDS = 1 << 17
#: Longer words are not put in it. Words that it does not hold are hashed where they stand.
DICTIONARY_LENGTH = 64
#: Only digits, a-z and characters beyond ASCII make words.
_OTHERS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """A text in which A-Z is lower-cased and every character outside words is a blank."""
    return F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), UPPER + _OTHERS, LOWER + " " * len(_OTHERS)), F.lit(" "))


def frequent_words(texts: DataFrame) -> list[str]:
    """Words of the column ``words`` that make up at least 1 / ``DICTIONARY_WORDS`` of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                words = pc.ascii_split_whitespace(batch.column(0).slice(at, 500)).flatten()
                yield pa.RecordBatch.from_struct_array(pc.value_counts(words))

    counts = texts.select("words").mapInArrow(count, "values string, counts long").where("values <> ''")
    counts = cut_lineage(counts.groupBy("values").agg(F.sum("counts").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = counts.where((F.col("n") * DICTIONARY_WORDS >= total) & (F.length("values") <= DICTIONARY_LENGTH))
    return often.select("values").toArrow().column(0).to_pylist()


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    """What a CRC-32 register becomes after one more byte of zeros."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return crc


def _shift_tables(powers: int) -> np.ndarray:
    """For 1, 2, 4, ... bytes of zeros: the new register for each value of each of its four bytes."""
    single = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [_zero_byte(single)]
    for _ in range(powers - 1):
        tables.append(_look_up(tables[-1], tables[-1]))
    return np.stack(tables)


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    parts = [table[k][(crc >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


_SHIFTS = _shift_tables(31)


def combine(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings from the CRC-32 of both parts and the length of the second."""
    for power in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> power & 1, _look_up(_SHIFTS[power], first), first)
    return first ^ second


def run_codes(crc: np.ndarray, size: np.ndarray, longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` neighbouring words, joined by a blank."""
    found, run = [crc], crc
    blank, one = np.uint32(crc32(b" ")), np.ones(1, np.int64)
    for k in range(1, longest):
        run = combine(combine(run[:-1], blank, one), crc[k:], size[k:])
        found.append(run)
    return np.concatenate(found)


class WordScanner:
    """Reads the words of a text as CRC-32 and length in bytes."""

    def __init__(self, words: list[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, word in enumerate(words):
            self.automaton.add_word(f" {word} ", k)
        if words:
            self.automaton.make_automaton()
        # the payload of each word: CRC-32, bytes and characters
        self.crc = np.array([crc32(w.encode()) for w in words], np.uint32)
        self.size = np.array([len(w.encode()) for w in words], np.int64)
        self.length = np.array([len(w) for w in words], np.int64)

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``text`` comes from :func:`plain_words`."""
        found = np.fromiter(self.automaton.iter(text) if len(self.automaton) else (), np.dtype([("end", "i8"), ("word", "i8")]))
        end, word = found["end"], found["word"]
        crc, size, length = self.crc[word], self.size[word], self.length[word]
        if length.sum() == len(text) - text.count(" "):
            return crc, size
        # words outside the dictionary stand between matches
        gap_from, gap_to = np.r_[0, end], np.r_[end - length, len(text)]
        places, unknown = [], []
        for k in np.flatnonzero(gap_to > gap_from + 1).tolist():
            for word in text[gap_from[k]:gap_to[k]].split(" "):
                if word:
                    places.append(k)
                    unknown.append(word.encode())
        return (np.insert(crc, places, np.array([crc32(w) for w in unknown], np.uint32)),
                np.insert(size, places, [len(w) for w in unknown]))


_SCANNERS: dict[int, WordScanner] = {}


def read_features(texts: DataFrame, words: list[str], longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` with ``n_words`` and the ``buckets`` of all runs of words in its column ``words``."""
    shared = texts.sparkSession.sparkContext.broadcast(" ".join(words))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = crc32(shared.value.encode())
        if key not in _SCANNERS:
            _SCANNERS.clear()
            _SCANNERS[key] = WordScanner(shared.value.split(" ") if shared.value else [])
        for batch in batches:
            place = batch.schema.get_field_index("words")
            counts, found = [], []
            for text in batch.column(place):
                crc, size = _SCANNERS[key].scan(text.as_py())
                counts.append(len(crc))
                found.append((run_codes(crc, size, longest) % np.uint32(buckets)).astype(np.int32))
            offsets = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate([*found, np.zeros(0, np.int32)]))
            kept = batch.drop_columns(["words"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(counts, pa.int64()), lists],
                                             names=[*kept.schema.names, "n_words", "buckets"])

    added = [T.StructField("n_words", T.LongType()), T.StructField("buckets", T.ArrayType(T.IntegerType()))]
    return texts.mapInArrow(read, T.StructType([*texts.drop("words").schema.fields, *added]))


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = rows.toArrow(), np.zeros(buckets, np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more common each bucket is in the target, rounded down."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a document's features."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            n = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(n)
            total = np.r_[0, np.cumsum(gains[lists.flatten().to_numpy()])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(total[ends] - total[ends - n])],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.select("doc_id", "n_words", "buckets").mapInArrow(
        add_up, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Every document with its ``score``, and the ``rank`` of those drawn.

    Returns ``doc_id``, ``n_features`` (runs of 1 to ``longest`` words), ``weight``, ``score`` and
    ``rank``: of the documents with ``LEAST_WORDS`` words or more, the ``percent`` per cent with
    the highest scores are drawn, ties to the smaller id. The noise depends on ``seed`` and
    id alone, so a draw can be repeated.

    NULL and empty texts have no features and the weight 0. Rows without id have no score and
    are not drawn. Rows that repeat an id each count and are ranked one by one. An empty target
    is even over all buckets, and an empty table gives no rows. Further columns are ignored.
    """
    corpus = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words"))
    aim = target.select(plain_words(F.col("text")).alias("words"))
    known = frequent_words(corpus.select("words").unionByName(aim))
    features = cut_lineage(read_features(corpus, known, longest), "features")
    gains = bucket_gains(bucket_counts(features), bucket_counts(read_features(aim, known, longest)))

    even = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
            .cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = cut_lineage(weigh(features, gains).withColumn("score", F.col("weight") + noise), "scores")
    able = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    ranked = global_row_number(scored.where(able).withColumn("_down", -F.col("score")), ["_down", "doc_id"], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """Draw the documents that resemble the benchmark texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
