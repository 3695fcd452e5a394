"""Format conversations for chat training, assembled column-wise.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings
inside texts are escaped reversibly: a backslash goes between ``<`` and ``|``,
and one more where backslashes already stand there. Roles escape backslashes
and line ends too, so that a role stays on its line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)

FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, length: long>>"
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.large_string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
])


def escaped(column):
    """A text column whose control strings can no longer be read as such."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo ``escaped``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_role(column):
    """A role on one line, without control strings."""
    role = F.replace(F.coalesce(column, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(role, F.lit("\n"), F.lit("\\n")), F.lit("<|"), F.lit("<\\|"))


def unescape_role(role: str) -> str:
    """Undo ``escaped_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data, starts and lengths of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def assemble(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Format whole conversations; rows are ordered by conversation and turn.

    Segment lengths give cumulative offsets, and each kind of segment is
    scattered into one preallocated buffer, which becomes the Arrow column.
    """
    rows = batch.num_rows
    head, middle, tail = (np.frombuffer(x.encode(), np.uint8) for x in (START, "\n", END + "\n"))
    roles, texts = _bytes_of(batch.column(1)), _bytes_of(batch.column(2))
    fixed = lambda x: (x, np.zeros(rows, np.int64), np.full(rows, len(x), np.int64))
    segments = [fixed(head), roles, fixed(middle), texts, fixed(tail)]
    lengths = np.stack([s[2] for s in segments], axis=1)
    ends = np.cumsum(lengths.ravel())
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    buffer = np.empty(int(ends[-1]), np.uint8)
    for k, (data, source, length) in enumerate(segments):
        within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        buffer[np.repeat(starts[:, k], length) + within] = data[np.repeat(source, length) + within]

    ids = batch.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    offsets = np.r_[starts[first, 0], ends[-1]].astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(buffer))
    learned = np.flatnonzero(batch.column(3).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learned, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[learned, 3] - offsets[owner]), pa.array(lengths[learned, 3])], ["start", "length"])
    counts = np.bincount(owner, minlength=len(first))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first)), formatted, lists], schema=_ARROW)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its formatted text and the byte spans that carry loss.

    Turns follow ``turn``; equal turn numbers follow role, then text, and NULL
    numbers come first. NULL roles and texts count as empty, and repeated rows
    stay. Rows without ``conv_id`` form one conversation without id. An empty
    table gives no rows; further columns are ignored.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []  # the conversation that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).fill_null(-(1 << 63))
            last = pc.index(ids, ids[-1]).as_py()
            if last or kept and kept[-1].column(0)[-1] != batch.column(0)[0]:
                done = pa.Table.from_batches([*kept, batch.slice(0, last)]).combine_chunks().to_batches()
                yield from map(assemble, done)
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield from map(assemble, pa.Table.from_batches(kept).combine_chunks().to_batches())

    rows = turns.select(F.col("conv_id").cast("long"), "turn", escaped_role(F.col("role")).alias("role"),
                        escaped(F.col("text")).alias("text"),
                        F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "learn").mapInArrow(whole, FORMATTED)


DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations back and digest what they say.

    ``turns_sha256`` covers role, newline, text, newline of each turn and
    ``loss_sha256`` the unescaped text under the loss spans, both in order.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                raw = row["formatted"].encode()
                turns = [(unescape_role(a), unescape(b)) for a, b in _TURN.findall(row["formatted"])]
                learned = "".join(unescape(raw[s["start"]:s["start"] + s["length"]].decode())
                                  for s in row["loss_spans"])
                out.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"]),
                })
            yield pa.RecordBatch.from_pylist(out, schema=_DIGEST)

    return formatted.mapInArrow(parse, DIGEST)


_DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
