"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are packed best-fit inside each partition. Bins that are nearly full are
final; underfull bins go on as single items to fewer partitions, round after
round, until one bounded partition packs the rest.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.tables import read_table
from tidemart.session import cut_lineage

CAPACITY = 2048
#: Distinct words a worker remembers between batches; then it starts afresh.
REMEMBERED_WORDS = 1_500_000
#: Text bytes tokenized at a time.
SLICE_BYTES = 8 << 20

PIECES = "doc_id long, row_id long, piece int, start long, length long, ids_crc32 long"
_PIECES = pa.schema([("doc_id", pa.int64()), ("row_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids_crc32", pa.int64())])


_LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}
#: Words that a tokenizer must treat as :class:`WordTokenizer` expects.
PROBES = ["Word", "WORD,", "word.", "x9.", "don't", "Été", "été,", "naïve", "Straße", "東京", "e\u0301t", "a-b.", "...", "Ünïcödes", "zyxwvut"]


class WordTokenizer:
    """Token ids of texts. Words repeat far more often than texts, so each is encoded once.

    That is right for vocabularies that never join across white space, ignore case, and
    take a closing mark as a token of its own. Others are told by ``PROBES`` and encode
    their texts whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # lower-case words made of letters alone need no normalizing or splitting: many of them
        # are encoded as one text, in which the last token of each word bears a suffix
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.closes[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = True
        self._learn(PROBES)
        parts = [np.frombuffer(self.known[w], np.uint32).tolist() for w in PROBES]
        self.by_word = parts == [encode(w) for w in PROBES] and sum(parts, []) == encode("  ".join(PROBES).translate(_LOWER))

    def _encode_words(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def _encode_letters(self, words: list[str]) -> None:
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            return self._encode_words(words)
        blob, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = blob[at:end]
            at = end

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet; "word," follows from "word" and ","."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        marked = [w for w in words if w.endswith((".", ",")) and w[-2:-1].isalnum()]
        new = list({*words, ".", ","}.difference(marked).union([w[:-1] for w in marked]) - self.known.keys())
        plain = [w.isalpha() and w.islower() and w == w.lower() and is_normalized("NFC", w) for w in new]
        for encode, some in ((self._encode_letters, list(compress(new, plain))),
                             (self._encode_words, [w for w, p in zip(new, plain) if not p])):
            for at in range(0, len(some), 10_000):
                encode(some[at:at + 10_000])
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, in order."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return [np.array(x.ids, np.uint32) for x in found]
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
            self._learn([w for w in distinct if w not in self.known])  # if the memory started afresh
        blobs = [self.known[w] for w in distinct]
        size = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        ids = np.frombuffer(b"".join(blobs), np.uint32)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        lengths = size[codes]
        ends = np.cumsum(lengths)
        source = np.repeat((np.cumsum(size) - size)[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())
        stream = ids[source]
        bounds = np.r_[0, ends][words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [stream[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def cut_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize each text, add ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Only texts longer than that are cut. NULL and empty texts are one piece that
    holds the end id alone. ``row_id`` tells repeated rows apart.
    """
    name = f"{crc32(vocabulary):08x}"
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenizer() -> WordTokenizer:
        if name not in _TOKENIZERS:
            import tempfile

            with tempfile.NamedTemporaryFile(suffix=".json") as file:
                file.write(shared.value)
                file.flush()
                _TOKENIZERS[name] = WordTokenizer(file.name)
        return _TOKENIZERS[name]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer()
        for batch in batches:
            texts = batch.column(2)
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
            bounds = np.r_[0, np.flatnonzero(np.diff(ends)) + 1, batch.num_rows]
            for a, b in zip(bounds[:-1], bounds[1:]):
                out = []
                for doc, row, ids in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(),
                                         coder.encode(texts.slice(a, b - a))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    out += [(doc, row, k, at, min(capacity, len(ids) - at), crc32(ids[at:at + capacity].tobytes()))
                            for k, at in enumerate(range(0, len(ids), capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*out), _PIECES)] if out else
                    [pa.array([], f.type) for f in _PIECES], schema=_PIECES)

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: positions of the items of each bin, in order."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free space and bin, sorted
    for at in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[at]
        k = bisect_left(room, (size, -1))
        if k < len(room):
            free, chosen = room.pop(k)
        else:
            free, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(at)
        if free > size:
            insort(room, (free - size, chosen))
    return bins


MEMBERS = ("array<struct<doc_id: long, row_id: long, piece: int, start: long, length: long, "
           "ids_crc32: long, offset: long>>")
BINS = f"length long, members {MEMBERS}"
_MEMBER = pa.struct([*_PIECES, ("offset", pa.int64())])
_BINS = pa.schema([("length", pa.int64()), ("members", pa.list_(_MEMBER))])


def _pack_block(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Put items (underfull bins with their members) into new bins."""
    bins = best_fit(items.column("length").to_pylist(), capacity)
    members = items.column("members").combine_chunks().take(pa.array([at for b in bins for at in b], pa.int64()))
    flat = members.flatten()
    counts = members.value_lengths().to_numpy(zero_copy_only=False)
    item_ends = np.cumsum([len(b) for b in bins])
    offsets = np.r_[0, np.cumsum(counts)[item_ends - 1]]
    lengths = flat.field("length").to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(lengths)]
    within = ends[:-1] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
    placed = pa.StructArray.from_arrays(
        [*(flat.field(f.name) for f in _PIECES), pa.array(within, pa.int64())], fields=list(_MEMBER))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.diff(ends[offsets]), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), placed)],
        schema=_BINS)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = 3, block: int = 50_000,
                nearly_full: float = 0.995) -> DataFrame:
    """Give every piece a ``sequence_id`` and a gapless ``offset`` in it.

    Each round packs blocks of at most ``block`` items best-fit. Bins filled to
    ``nearly_full`` are final, the others meet the leftovers of other partitions
    as items of the next round; the last round keeps all its bins. An empty
    table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, block - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows == block:
                    yield _pack_block(pa.Table.from_batches(held), capacity)
                    held, rows = [], 0
        if rows:
            yield _pack_block(pa.Table.from_batches(held), capacity)

    columns = [f.name for f in _PIECES]
    items = pieces.select("length", F.array(F.struct(*columns, F.lit(0).cast("long").alias("offset"))).alias("members"))
    full = F.col("length") >= int(nearly_full * capacity)
    final, items = [items.where(full)], items.where(~full)
    key = F.xxhash64("members.row_id", "members.piece")
    for left in reversed(range(rounds)):
        parts = max(1, -(-items.count() // block))
        bins = cut_lineage(items.repartition(parts, key).mapInArrow(pack, BINS), "bins")
        final.append(bins.where(full) if left else bins)
        items = bins.where(~full)
    packed = final[0]
    for more in final[1:]:
        packed = packed.unionByName(more)
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.explode("members").alias("m")).select("m.*", "sequence_id")


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack documents; one row per piece.

    The vocabulary is a file of the ``tokenizers`` library, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    return pack_pieces(cut_lineage(cut_pieces(docs, vocabulary, capacity), "pieces"), capacity).drop("row_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents."""
    return pack_documents(read_table(spark, root, "documents"))
