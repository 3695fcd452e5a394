"""Group near-duplicate documents by consistent weighted sampling.

Texts are weighted sets of five-word shingles (TF-IDF). Improved consistent
weighted sampling draws shingles so that two texts draw alike with a probability
equal to their weighted Jaccard similarity. Texts that agree on a band of draws
are compared exactly, and verified links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.shingles import mix, shingle_hashes
from tidemart.llm.tables import read_table
from tidemart.session import cut_lineage

SIMILARITY = 0.8
#: At a similarity of 0.8, a pair misses all bands once in 20,000 times.
BANDS, BAND_DRAWS = 14, 3
#: Shingles share this many document counters, a table of fixed size.
COUNTERS = 1 << 18
BLOCKS = 16
#: Most ids that are broadcast to select texts; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Texts of one band that are compared with each other in one place; more are dealt
#: out as pairs of such groups.
TILE = 512
#: Text bytes hashed at a time.
SLICE_BYTES = 4 << 20


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SLICE_BYTES`` of text."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    bounds = np.r_[0, np.flatnonzero(np.diff(ends)) + 1, batch.num_rows]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their text and how often they stand there."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
    at = np.flatnonzero(new)
    return hashes[at], owner[at], np.diff(np.r_[at, len(hashes)])


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """The weight behind each counter: 1 plus the inverse document frequency over all
    texts, scaled to at most 1.

    The weight of a text that is copied very often falls no lower than half, so
    that its altered copies still draw alike. Chance company in a counter is taken
    off, and shingles of few documents weigh alike.
    """
    schema = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("counts", pa.binary()), ("texts", pa.int64())])

    def rows(counts, n, part=0):
        blocks = np.split(counts, BLOCKS)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()), pa.array([part] * BLOCKS, pa.int32()),
             pa.array([b.astype("<i8").tobytes() for b in blocks], pa.binary()), pa.array([n] * BLOCKS, pa.int64())],
            schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counts, n = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            for part in _slices(batch, 0):
                hashes, _, _ = _distinct(*shingle_hashes(part.column(0)))
                counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                n += part.num_rows
        yield rows(counts, n, TaskContext.get().partitionId() % 256)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), "<i8") for c in table.column("counts"))
        return pa.table([table.column("block")[:1], table.column("part")[:1], pa.array([total.tobytes()], pa.binary()),
                         pa.array([pc.sum(table.column("texts")).as_py()], pa.int64())], schema=schema)

    ddl = "block int, part int, counts binary, texts long"
    # tasks meet in groups of a few first, then once for each block
    merged = (texts.select("text").mapInArrow(count, ddl).groupBy("block", "part").applyInArrow(add, ddl)
              .groupBy("block").applyInArrow(add, ddl).collect())
    if not merged:
        return np.ones(COUNTERS, np.float32)
    counts = np.concatenate([np.frombuffer(r.counts, "<i8") for r in sorted(merged, key=lambda r: r.block)])
    usual, most = np.median(counts), merged[0].texts + 2
    holders = np.maximum(counts - usual - 4 * np.sqrt(usual), 1)
    return (1 + np.log(most / holders) / np.log(most)).astype(np.float32)


class Sampler:
    """Consistent weighted draws of shingles."""

    def __init__(self, draws: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.seeds = rng.integers(1, 1 << 63, draws, dtype=np.uint64) | np.uint64(1)
        # each shingle looks its random numbers up by three parts of its hash
        self.rate = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_scale = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.shift = rng.random(1 << 16, dtype=np.float32)

    def draw(self, hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
        """One row of draws for each text; rows of texts without shingles are zero."""
        out = np.zeros((texts, len(self.seeds)), np.uint64)
        if not len(hashes):
            return out
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lengths = np.diff(np.r_[starts, len(owner)])
        log_weights = np.log(weights)
        for k, seed in enumerate(self.seeds):
            own = (hashes ^ seed) * np.uint64(0x9E3779B97F4A7C15)
            rate = self.rate[own >> np.uint64(48)]
            shift = self.shift[(own >> np.uint64(32)) & np.uint64(0xFFFF)]
            step = np.floor(log_weights / rate + shift)
            cost = self.log_scale[(own >> np.uint64(16)) & np.uint64(0xFFFF)] - rate * (step - shift + 1)
            least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), lengths))
            drawn = mix(hashes[least] ^ (step[least].astype(np.int64).astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
            first = np.r_[True, owner[least][1:] != owner[least][:-1]]
            out[owner[starts], k] = np.minimum.reduceat(drawn, np.flatnonzero(first))
        return out


def _band_keys(draws: np.ndarray) -> np.ndarray:
    """Keys of single bands and of neighbouring bands together.

    The longer keys part a crowd that agrees on one common band by chance.
    """
    bands = draws.reshape(len(draws), BANDS, BAND_DRAWS)
    single = np.zeros(bands.shape[:2], np.uint64)
    for k in range(BAND_DRAWS):
        single = mix(single * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    single = mix(single + np.arange(BANDS, dtype=np.uint64))
    return np.concatenate([single, mix(single * np.uint64(3) + np.roll(single, 1, axis=1))], axis=1).astype(np.int64)


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two sets of (sorted shingles, weights), weighted or plain.

    The larger counts: wording that many altered copies share looks common, and
    its weight alone would part them.
    """
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return max(float(shared / max(a[1].sum() + b[1].sum() - shared, 1e-9)),
               len(i) / max(len(a[0]) + len(b[0]) - len(i), 1))


def connect(links: DataFrame) -> DataFrame:
    """Classes of linked nodes (``a``, ``b``): each ``node`` with its smallest fellow."""
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct(), "edges")
    labels = cut_lineage(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node")
                .agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        # follow the label of the label, which halves the way to the smallest node
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        step = cut_lineage(step.join(jump, "next", "left").select(
            "node", "label", F.least("next", F.coalesce("beyond", "next")).alias("next")), "labels")
        labels = step.select("node", F.col("next").alias("label"))
        if step.where("next < label").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id of its near duplicates) of every row.

    Equal texts always share a class; NULL counts as empty. A row without id has
    no class. Documents without near duplicates are classes of their own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(shingle_rarity(texts))

    def weighted(column: pa.Array):
        hashes, owner, times = _distinct(*shingle_hashes(column))
        return hashes, owner, times * shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(BANDS * BAND_DRAWS)
        for batch in batches:
            for part in _slices(batch, 2):
                hashes, owner, weights = weighted(part.column(2))
                keys = _band_keys(sampler.draw(hashes, owner, weights, part.num_rows))
                flat = pa.array(keys.ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), flat)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["doc_id", "digest", "keys"])

    signed = cut_lineage(texts.select("doc_id", F.unhex(F.md5("text")).alias("digest"), "text")
                         .mapInArrow(sign, "doc_id long, digest binary, keys array<long>"), "signatures")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    bands = cut_lineage(signed.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                        .select("doc_id", F.explode("keys").alias("key")).distinct(), "bands")
    leaders = (bands.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
               .where("a < last").drop("last"))
    held = cut_lineage(bands.join(leaders, "key"), "held-bands")
    pairs = cut_lineage(held.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct(), "pairs")

    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if pairs.count() <= BROADCAST_ROWS:
        paired = F.broadcast(paired)
    # an id can repeat with other texts; one of them speaks for it
    chosen = cut_lineage(texts.join(paired, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "paired")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, 2):
                sides = []
                for column in (part.column(2), part.column(3)):
                    hashes, owner, weights = weighted(column)
                    ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
                    sides.append([(hashes[i:j], weights[i:j]) for i, j in zip(ends[:-1], ends[1:])])
                alike = [_similarity(a, b) >= similarity for a, b in zip(*sides)]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    side = lambda name: chosen.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    links = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
                        .mapInArrow(compare, "a long, b long"), "links")

    # texts unlike the smallest id of their band can still be like each other
    classes = connect(links)
    mixed = (held.where("n > 2").select("key", "doc_id", "n").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("label", F.coalesce("label", "doc_id")))
    mixed = cut_lineage(mixed.join(mixed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                                   .where("low < high").select("key"), "key"), "mixed-bands")

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, label, tile = (table.column(c).to_numpy().copy() for c in ("doc_id", "label", "tile"))
        key, x, y = (table.column(c)[0].as_py() for c in ("key", "x", "y"))
        todo = np.triu(label[:, None] != label, 1)
        if x != y:
            todo &= tile[:, None] != tile
        # a pair that shares several bands is compared in that of the smallest key
        holders: dict[int, list[int]] = {}
        for k, keys in enumerate(table.column("keys").to_pylist()):
            for other in keys:
                if other < key:
                    holders.setdefault(other, []).append(k)
        for rows in holders.values():
            if len(rows) > 1:
                todo[np.ix_(rows, rows)] = False
        found = []
        if todo.any():
            hashes, owner, weights = weighted(table.column("text").chunk(0))
            distinct, place = np.unique(hashes, return_inverse=True)
            add = lambda x: np.bincount(owner, x, len(ids))
            sizes, sums, own = add(None), add(weights), np.zeros(len(distinct))
            for i in np.flatnonzero(todo.any(axis=1)):
                # both similarities of one text to all others at once, as in _similarity
                mine = slice(*np.searchsorted(owner, [i, i + 1]))
                own[place[mine]] = weights[mine]
                both = own[place]
                shared, common = add(np.minimum(both, weights)), add(both > 0)
                own[place[mine]] = 0
                alike = np.maximum(shared / np.maximum(sums[i] + sums - shared, 1e-9),
                                   common / np.maximum(sizes[i] + sizes - common, 1)) >= similarity
                found += [(ids[i], ids[j]) for j in np.flatnonzero(alike & todo[i] & (label != label[i]))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    tiles = F.ceil(F.col("n") / TILE).cast("int")
    keys = mixed.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    more = (mixed.withColumn("tile", F.pmod(F.xxhash64("doc_id"), tiles).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .select("key", "doc_id", "label", "tile", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"))
            .join(keys.join(chosen, "doc_id"), "doc_id").groupBy("key", "x", "y").applyInArrow(search, "a long, b long"))
    classes = connect(links.union(cut_lineage(more, "further-links")))
    return (signed.select("doc_id", "digest").join(copies, "digest")
            .join(classes.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", F.coalesce("label", "first").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that of the smallest id.

    Of rows that repeat an id, one stays; rows without id all stay.
    """
    others = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
