"""Quality scores by the vote of similar labelled texts.

A text is described by how often each pair of neighbouring bytes occurs in it,
hashed to a fixed width, and by how much of it repeats.  A truncated singular
value decomposition of labelled texts projects this to a few latent dimensions.  A bounded set of labelled
vectors goes to every task, which compares all of its documents with all of
them, one block product at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from mercata.llm.hashing import WHITE_SPACE, runs, word_hashes
from mercata.llm.labels import held_out, labelled_sample

#: Documents from this score on are called good.
GOOD_FROM = 0.7
#: Hashed byte pairs, and documents in one block product.
WIDTH, BLOCK = 2048, 512


def pair_profiles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Square roots of the shares of hashed byte pairs and of repeated runs, for blocks of rows.

    The last column is the share of three-word runs that occurred before in the
    text.  A text of fewer than two bytes has only zeros.
    """
    slots = (np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)).astype(np.int64)
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for first in range(0, len(texts), BLOCK):
        end = min(first + BLOCK, len(texts))
        counts = np.zeros((end - first, WIDTH), np.float32)
        for row in range(first, end):
            raw = data[offsets[row] : offsets[row + 1]]
            if len(raw) > 1:
                counts[row - first] = np.bincount(slots[raw[:-1].astype(np.int64) << 8 | raw[1:]], minlength=WIDTH)
        total = counts.sum(axis=1, keepdims=True)
        again = _repeated_share(texts[first:end])
        yield first, end, np.sqrt(np.column_stack([counts / np.maximum(total, 1), again]))


def _repeated_share(texts: pa.Array) -> np.ndarray:
    out = np.zeros(len(texts), np.float32)
    for first, _, hashes, bounds in word_hashes(texts, WHITE_SPACE):
        found, limits = runs(hashes, bounds, (0, 1, 2))
        for row, (a, b) in enumerate(zip(limits, limits[1:]), first):
            if b > a:
                out[row] = 1 - len(np.unique(found[a:b])) / (b - a)
    return out


class NeighbourVote:
    """Nearest labelled texts in a latent space, weighted by cosine similarity."""

    def __init__(self, dimensions: int = 64, neighbours: int = 15):
        self.dimensions, self.neighbours = dimensions, neighbours
        self.basis = np.zeros((WIDTH + 1, 0), np.float32)
        self.vectors = np.zeros((0, 0), np.float32)
        self.labels = np.zeros(0, np.float32)

    def fit(self, rows: DataFrame) -> NeighbourVote:
        """Take a bounded table of rows (id, text, label 0 or 1) as the voters.

        Without a row every score is one half.
        """

        def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, profiles in pair_profiles(batch.column("text")):
                    part = batch.slice(first, end - first)
                    packed = pa.array([p.astype(np.float16).tobytes() for p in profiles], pa.binary())
                    yield pa.RecordBatch.from_arrays([part.column("id").cast(pa.string()), part.column("label"), packed], ["id", "label", "profile"])

        got = rows.select("id", "text", "label").mapInArrow(profile, "id string, label int, profile binary").collect()
        if got:
            got.sort(key=lambda r: (r.id, bytes(r.profile)))
            profiles = np.frombuffer(b"".join(bytes(r.profile) for r in got), np.float16).reshape(len(got), WIDTH + 1).astype(np.float32)
            _, axes = np.linalg.eigh(profiles.T @ profiles)
            self.basis = axes[:, ::-1][:, : self.dimensions].copy()
            self.vectors = _unit(profiles @ self.basis)
            self.labels = np.array([r.label for r in got], np.float32)
        return self

    def score(self, df: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Append the vote on each whole text; null texts count as empty."""
        sent = df.sparkSession.sparkContext.broadcast((self.basis, self.vectors, self.labels))
        neighbours = self.neighbours

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [_vote(profiles, *sent.value, neighbours) for _, _, profiles in pair_profiles(batch.column(text))]
                yield batch.append_column(name, pa.array(np.concatenate([*scores, np.zeros(0)])))

        return df.mapInArrow(run, StructType([*df.schema.fields]).add(name, DoubleType()))


def _vote(profiles: np.ndarray, basis: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    """Share of the nearest voters' similarity that comes from label 1."""
    if not len(labels):
        return np.full(len(profiles), 0.5)
    cosine = _unit(profiles @ basis) @ vectors.T
    k = min(neighbours, len(labels))
    nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 1e-6).astype(np.float64) ** 8
    return np.clip((weight * labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the labelled texts outside the held-out fold.

    One row per row of ``documents``: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.7 on).  A null id is not held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    voters = NeighbourVote().fit(labelled_sample(docs, labels, "quality", max_rows=4096))
    return voters.score(docs.select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
