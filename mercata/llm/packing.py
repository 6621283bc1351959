"""Pack token ids of documents into rows of equal length for training.

Documents longer than a row are cut into full rows and a rest.  Rests and short
documents are placed by best fit, longest first: each goes to the row with the
least room that still holds it.  A segment tree over amounts of room finds that
row in a number of steps that grows with the logarithm of the row length.

Tasks pack the documents that they read, some millions of tokens at a time, so
nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How text is split before merging, as the vocabulary was made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that a task gathers before it packs them.
GATHER_TOKENS = 4 << 20

ROW_SCHEMA = (
    "n_tokens int, ids binary, position_ids binary, cumulative_lengths array<int>, "
    "segments array<struct<doc_id:long,start:int,length:int>>"
)


class RoomTree:
    """Rows by the room that they have left; finds the least room that is large enough."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the smallest room of at least ``least``."""
        node = least + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Pieces of each row; longer pieces are placed first, equal ones in their order."""
    tree, rows = RoomTree(row_length), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        room, row = tree.take(size) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            tree.add(room - size, row)
    return rows


def _pack(docs: list[tuple[int | None, np.ndarray]], row_length: int, padding: int) -> pa.RecordBatch:
    """Lay documents out in rows: ids, positions that restart with each segment, and where segments end."""
    pieces = [(doc, start, ids[start : start + row_length]) for doc, ids in docs for start in range(0, len(ids), row_length)]
    rows = best_fit(np.array([len(p[2]) for p in pieces], np.int64), row_length)
    ids = np.full((len(rows), row_length), padding, np.uint16)
    positions = np.zeros((len(rows), row_length), np.uint16)
    count = np.arange(row_length, dtype=np.uint16)
    ends, segments = [], []
    for k, row in enumerate(rows):
        at, limits, held = 0, [0], []
        for doc, start, part in map(pieces.__getitem__, row):
            ids[k, at : at + len(part)], positions[k, at : at + len(part)] = part, count[: len(part)]
            at += len(part)
            limits.append(at)
            held.append({"doc_id": doc, "start": start, "length": len(part)})
        ends.append(limits)
        segments.append(held)
    kind = pa.struct([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([e[-1] for e in ends], pa.int32()),
            pa.array([x.tobytes() for x in ids], pa.binary()),
            pa.array([x.tobytes() for x in positions], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array(segments, pa.list_(kind)),
        ],
        ["n_tokens", "ids", "position_ids", "cumulative_lengths", "segments"],
    )


def load_ranks(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from a file of ranks, read once per worker process."""
    if path not in _LOADED:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        _LOADED[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _LOADED[path]


_LOADED: dict[str, tiktoken.Encoding] = {}


def pack_documents(docs: DataFrame, row_length: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Encode rows of (doc_id, text) and pack them into rows of ``row_length`` ids.

    ``ids`` and ``position_ids`` are little-endian unsigned 16-bit values;
    after ``n_tokens`` ids a row is padded with the first id beyond the
    vocabulary.  ``cumulative_lengths`` holds 0 and the end of each segment,
    and ``segments`` says which document each comes from and at which of its
    tokens it starts, so every document can be put together again.  Null and
    empty texts have no token and no segment.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_ranks(path)
        held, n = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = coder.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype(np.uint16)
                held.append((doc, ids))
                n += len(ids)
                if n >= GATHER_TOKENS:
                    yield _pack(held, row_length, coder.n_vocab)
                    held, n = [], 0
        if n:
            yield _pack(held, row_length, coder.n_vocab)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ROW_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
