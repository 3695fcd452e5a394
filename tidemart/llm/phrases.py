"""Find collocations: phrases whose words stand together far more often than chance.

Texts are cut by prefix-free parsing. Where the hash of a few words triggers it, a
new chunk begins, and each chunk runs on over the words that started the next one.
The same passage therefore gives the same chunks wherever it stands, and every short
phrase lies whole in the chunk in which it starts. Phrases are counted once in each
distinct chunk, times the number of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.shingles import mix
from tidemart.llm.tables import read_table
from tidemart.session import cut_lineage

#: Words in the longest phrase.
LONGEST = 5
#: Occurrences that a phrase needs.
LEAST_COUNT = 100
#: Phrases reported for each language.
REPORTED = 2000
#: A chunk has about so many words of its own.
CHUNK_WORDS = 16
#: Text bytes handled at a time.
SLICE_BYTES = 8 << 20
#: Slots of the table that rules out rare phrases. Its size is fixed: phrases that share
#: a slot are counted in vain, none is lost.
SLOTS = 1 << 26
_PRIME = np.uint64(0x9E3779B97F4A7C15)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Batches cut or joined so that ``column`` holds about ``SLICE_BYTES``; one longer text stands alone."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(int(np.searchsorted(ends, before + SLICE_BYTES - size, "right")), at + (not held))
            if stop > at:
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1] - before)
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
            at = stop
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _joined(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The words of each range, joined by spaces."""
    taken = words.take(pa.array(_ranges(starts, lengths)))
    offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, taken), " ")


def _word_hashes(coded: pa.DictionaryArray, langs: np.ndarray) -> np.ndarray:
    """One hash per word, different for each language."""
    words = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    own = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    lang_codes, names = pd.factorize(langs)
    of_lang = pd.util.hash_array(np.asarray(names, object), categorize=False) if len(names) else own
    return own[coded.indices.to_numpy(zero_copy_only=False)] ^ mix(of_lang)[lang_codes]


def _window_hashes(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; beyond the last word, nothing is added."""
    total = word.copy()
    for k in range(1, size):
        total *= _PRIME
        total[:-k] += word[k:]
    return mix(total)


def parse_chunks(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``chunk``, ``own`` (how many of its
    words it does not share with the next chunk) and ``n`` (its occurrences)."""
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int32()), ("n", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            pieces = pc.split_pattern(batch.column(1), "\n")
            lang_of_piece = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), pc.list_value_length(pieces))
            lists = pc.ascii_split_whitespace(pieces.flatten())
            piece = np.repeat(np.arange(len(lists)), pc.list_value_length(lists))
            words = lists.flatten()
            real = pc.not_equal(words, "")  # blanks at either end of a piece leave empty words
            words, piece = words.filter(real), piece[real.to_numpy(zero_copy_only=False)]
            if not len(words):
                continue
            shared = longest - 1
            hashes = _window_hashes(_word_hashes(words.dictionary_encode(), lang_of_piece[piece]), shared)
            first = np.r_[True, piece[1:] != piece[:-1]]
            inside = np.zeros(len(piece), bool)  # whether the words of a window are in one piece
            inside[:len(piece) - shared + 1] = piece[:len(piece) - shared + 1] == piece[shared - 1:]
            starts = np.flatnonzero(first | (inside & (hashes % np.uint64(CHUNK_WORDS) == 0)))
            own = np.diff(np.r_[starts, len(piece)])
            goes_on = ~np.r_[first[starts[1:]], True]
            chunks = pa.table([pa.array(lang_of_piece[piece[starts]], pa.string()),
                               _joined(words, starts, own + shared * goes_on), pa.array(own, pa.int32())],
                              names=["lang", "chunk", "own"])
            counted = chunks.group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")])
            yield from counted.rename_columns(schema.names).cast(schema).to_batches()

    small = F.translate(F.coalesce("text", F.lit("")), UPPER + PIECE_ENDS, LOWER + "\n" * len(PIECE_ENDS))
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), small.alias("text"))
    return (rows.mapInArrow(parse, "lang string, chunk string, own int, n long")
            .groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")))


def count_phrases(chunks: DataFrame, sizes: list[int], known: int = 0, slots: bytes | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f``, its occurrences, for phrases of ``sizes`` words.

    With ``slots`` (see :func:`slots_of`), phrases are left out if one of the runs of
    ``known`` words in them is not in it.
    """
    table = None if slots is None else chunks.sparkSession.sparkContext.broadcast(slots)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            lists = pc.split_pattern(batch.column(1), " ")
            words, lengths = lists.flatten(), pc.list_value_length(lists).to_numpy()
            ends = np.cumsum(lengths)
            coded = words.dictionary_encode()
            langs, names = pd.factorize(batch.column(0).to_numpy(zero_copy_only=False))
            word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            own = batch.column(2).to_numpy()
            at = _ranges(ends - lengths, own)  # where a phrase may start
            end, times = np.repeat(ends, own), np.repeat(batch.column(3).to_numpy(), own)
            lang = np.repeat(langs, own)
            if table is not None:
                hashes = _window_hashes(_word_hashes(coded, np.repeat(names[langs], lengths)), known)
                slot = hashes % np.uint64(SLOTS)
                bits = np.frombuffer(table.value, np.uint8)
                often = np.r_[(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1, [0] * max(sizes)]
            code = lang.astype(np.int64)
            for size in range(1, max(sizes) + 1):
                keep = at + size <= end
                if table is not None and size >= known:
                    keep &= often[at + size - known] == 1
                at, end, times, lang, code = (x[keep] for x in (at, end, times, lang, code))
                if not len(at):
                    break
                code, distinct = pd.factorize(code * len(coded.dictionary) + word[at + size - 1])
                if size in sizes:
                    place = np.zeros(len(distinct), np.int64)
                    place[code] = np.arange(len(code))
                    f = np.bincount(code, times).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[lang[place]], pa.string()),
                         _joined(words, at[place], np.full(len(place), size)),
                         pa.array(np.full(len(place), size), pa.int32()), pa.array(f)], schema=schema)

    return (chunks.select("lang", "chunk", "own", "n").mapInArrow(count, "lang string, phrase string, size int, f long")
            .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")))


def slots_of(phrases: DataFrame, size: int) -> bytes:
    """A table of ``SLOTS`` bits in which those of the given phrases of ``size`` words are set."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column(1), " ").flatten()
            langs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), size)
            slot = _window_hashes(_word_hashes(words.dictionary_encode(), langs), size)[::size] % np.uint64(SLOTS)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64))], names=["slot"])

    words = (phrases.select("lang", "phrase").mapInArrow(place, "slot long")
             .groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")))
    found = words.toArrow()  # at most SLOTS / 64 rows
    table = np.zeros(SLOTS // 64, np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.tobytes()


def frequent_phrases(chunks: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """All phrases of 1 to ``longest`` words with ``least`` occurrences or more.

    No phrase is more frequent than the runs of words in it, so longer ones are counted
    only where all their words, and then all their pairs of words, are frequent.
    """
    often = lambda sizes, *known: cut_lineage(count_phrases(chunks, sizes, *known).where(F.col("f") >= least), "phrases")
    found = often([1])
    if longest > 1:
        pairs = often([2], 1, slots_of(found, 1))
        found = found.unionByName(pairs)
    if longest > 2:
        found = found.unionByName(often(list(range(3, longest + 1)), 2, slots_of(pairs, 2)))
    return found


def _run(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, reported: int = REPORTED,
                 absorbed: int = 100) -> DataFrame:
    """The ``reported`` best phrases of 2 to ``longest`` words for each language.

    ``docs`` has ``text`` and ``lang``; further columns are ignored. A text is split into
    pieces at ``.,;:!?`` and line ends, and phrases lie within a piece. Of the ways to cut
    a phrase in two, the one that chance explains best gives its ``score``: 1000 times
    ``a * n / (l * r)``, rounded down, where ``a``, ``l`` and ``r`` are the occurrences of
    the phrase and of its parts, and ``n`` is the number of words. Phrases inside a longer
    one that has at least ``absorbed`` percent of their occurrences are left out.

    NULL languages count as ``und``. NULL and empty texts hold no words, repeated rows count
    each time, and an empty table gives no rows. Ties go to more occurrences, then to the
    phrase that is smaller by its bytes.
    """
    chunks = cut_lineage(parse_chunks(docs, longest), "chunks")
    found = frequent_phrases(chunks, least, longest)
    words = F.split("phrase", " ")

    longer = found.where("size > 2").select("lang", F.col("f").alias("outer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
            F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _run(words, i, k))))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    left = (found.where("size > 1").join(longer, ["lang", "phrase"], "left")
            .where(F.col("outer").isNull() | (100 * F.col("outer") < absorbed * F.col("f"))))

    cuts = left.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
                       _run(words, F.lit(1), F.col("k")).alias("head"),
                       _run(words, F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    part = lambda text, count: found.select("lang", F.col("phrase").alias(text), F.col("f").alias(count))
    total = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    wide = lambda x: x.cast("decimal(19,0)")
    score = F.expr("cast(wide div parts as long)")
    scored = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"])
              .join(total, "lang")
              .withColumns({"wide": wide(1000 * F.col("a")) * wide(F.col("n")), "parts": wide(F.col("l")) * wide(F.col("r"))})
              .withColumn("score", score))
    best = F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut")
    phrases = scored.groupBy("lang", "phrase").agg(best).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= reported)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return collocations(read_table(spark, root, "documents"))
