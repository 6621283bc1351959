"""Toxicity scores from a sparse logistic model trained online.

Texts become sets of hashed words, word pairs and skip-grams.  The weights are
fitted with the FTRL-proximal rule: each coordinate has its own learning rate,
and an L1 term keeps every weight without enough evidence at exactly zero, so
the model is a short list of (index, weight) that is cheap to send to every
task.  Training runs in shards: each shard updates the shared state over its
own rows, and the states are averaged between passes.  A state has two numbers
for each slot, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from mercata.llm.hashing import PUNCTUATION, runs, word_hashes
from mercata.llm.labels import held_out, labelled_sample
from mercata.sources.sinks import write_table

#: Single words, neighbours, and pairs with one or two words between them.
GRAMS = ((0,), (0, 1), (0, 2), (0, 3))


def gram_indexes(texts: pa.Array, bits: int) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of rows, the feature indexes below ``2**bits`` and row bounds of each kind of gram."""
    for first, end, hashes, bounds in word_hashes(texts, PUNCTUATION):
        grams = [runs(hashes, bounds, offsets) for offsets in GRAMS]
        for h, limits in grams:
            np.right_shift(h, np.uint64(64 - bits), out=h)
        yield first, end, [(h.view(np.int64), limits) for h, limits in grams]


def _distinct(parts: list[tuple[np.ndarray, np.ndarray]], bits: int, table: np.ndarray | None = None) -> np.ndarray:
    """Distinct ``row << bits | index``, of those that ``table`` marks if it is given."""
    found = []
    for index, limits in parts:
        at = np.arange(len(index)) if table is None else np.flatnonzero(table[index])
        found.append((np.searchsorted(limits, at, "right") - 1) << bits | index[at])
    return np.unique(np.concatenate(found))


#: Parts in which the states of all shards are averaged.
PARTS = 16

#: Documents with at least this score are called toxic.
TOXIC_FROM = 0.3


def _pack(index: np.ndarray, bits: int) -> bytes:
    """Sorted slots in two bytes each, after the number of slots in every range of 65,536."""
    counts = np.bincount(index >> 16, minlength=(1 << bits >> 16) + 1)
    return counts.astype(np.int32).tobytes() + (index & 0xFFFF).astype(np.uint16).tobytes()


def _unpack(packed: bytes, bits: int) -> np.ndarray:
    ranges = (1 << bits >> 16) + 1
    counts = np.frombuffer(packed, np.int32, ranges)
    return np.repeat(np.arange(ranges) << 16, counts) | np.frombuffer(packed, np.uint16, offset=4 * ranges)


def _weights(slots: np.ndarray, z: np.ndarray, n: np.ndarray, bias: int, rates: tuple[float, float, float, float]) -> np.ndarray:
    """Weights of slots from their state; ``bias`` is the slot that the L1 term spares."""
    alpha, beta, l1, l2 = rates
    l1 = np.where(slots == bias, 0.0, l1)
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


class ToxicityModel:
    """FTRL-proximal logistic regression over hashed grams; ``bits`` sets the number of slots.

    Toxic rows are rare, so each counts ``toxic_weight`` times.
    """

    def __init__(
        self, bits: int = 20, shards: int = 4, passes: int = 6,
        alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0, toxic_weight: float = 3.0,
    ):
        self.bits, self.shards, self.passes = bits, shards, passes
        self.rates = alpha, beta, l1, l2
        self.toxic_weight = toxic_weight
        self.index = np.zeros(0, np.int64)
        self.weight = np.zeros(0)
        self.bias = 0.0

    def fit(self, rows: DataFrame) -> ToxicityModel:
        """Fit on a bounded table of rows (id, text, label 0 or 1).

        With no row every score is one half.
        """
        bits, shards = self.bits, self.shards

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, parts in gram_indexes(batch.column("text"), bits):
                    both = _distinct(parts, bits)
                    cuts = np.searchsorted(both >> bits, np.arange(end - first + 1))
                    index = both & (1 << bits) - 1
                    part = batch.slice(first, end - first)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("label"), pa.array([_pack(index[a:b], bits) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        ["id", "label", "grams"],
                    )

        id_type = rows.schema["id"].dataType.simpleString()
        stored = write_table(rows.select("id", "text", "label").mapInArrow(features, f"id {id_type}, label int, grams binary"), "toxicity-grams")
        dealt = stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        state = np.zeros((2, (1 << bits) + 1), np.float32)
        for _ in range(self.passes):
            state = self._pass(dealt, state)
        slots = np.flatnonzero(np.abs(state[0]) > self.rates[2])
        slots = np.append(slots[slots < 1 << bits], 1 << bits)
        w = _weights(slots, *state[:, slots].astype(float), 1 << bits, self.rates)
        self.index, self.weight, self.bias = slots[:-1], w[:-1], float(w[-1])
        return self

    def _pass(self, dealt: DataFrame, state: np.ndarray) -> np.ndarray:
        """One pass of every shard from the shared state (z and n of all slots); the mean of what they end with."""
        bits, size, rates, toxic_weight = self.bits, 1 << self.bits, self.rates, self.toxic_weight
        alpha = rates[0]
        sent = dealt.sparkSession.sparkContext.broadcast(state)

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            z, n = sent.value.astype(float)
            for grams, label in rows.sort_values("id")[["grams", "label"]].itertuples(index=False):
                at = np.append(_unpack(grams, bits), size)
                w = _weights(at, z[at], n[at], size, rates)
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                slope *= toxic_weight if label else 1.0
                rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
                z[at] += slope - rate * w
                n[at] += slope * slope
            parts = [x.tobytes() for x in np.array_split(np.stack([z, n]).astype(np.float32), PARTS, axis=1)]
            return pd.DataFrame({"shard": rows["shard"].iloc[0], "part": np.arange(PARTS), "state": parts})

        def average(part: pd.DataFrame) -> pd.DataFrame:
            states = [np.frombuffer(x, np.float32) for x in part.sort_values("shard")["state"]]
            return pd.DataFrame({"part": part["part"].iloc[:1], "state": [np.mean(states, axis=0).tobytes()]})

        ended = dealt.groupBy("shard").applyInPandas(train, "shard long, part long, state binary")
        means = ended.groupBy("part").applyInPandas(average, "part long, state binary").collect()
        out = [np.frombuffer(r.state, np.float32).reshape(2, -1) for r in sorted(means, key=lambda r: r.part)]
        sent.destroy()
        return np.concatenate(out, axis=1) if out else state

    def score(self, df: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Append the probability of toxicity of each whole text; null texts count as empty."""
        index, weight, bias, bits = self.index, self.weight, self.bias, self.bits
        sent = df.sparkSession.sparkContext.broadcast((index, weight))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(1 << bits, np.float32)
            table[sent.value[0]] = sent.value[1]
            for batch in batches:
                out = np.full(batch.num_rows, bias)
                for first, end, parts in gram_indexes(batch.column(text), bits):
                    both = _distinct(parts, bits, table)
                    out[first:end] += np.bincount(both >> bits, table[both & (1 << bits) - 1], end - first)
                yield batch.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30)))))

        return df.mapInArrow(run, StructType([*df.schema.fields]).add(name, DoubleType()))


def toxic_documents(spark: SparkSession, data_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Score every document with a model fitted on labelled rows outside the held-out fold.

    One row per row of ``documents``: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.3 on).  The fold is crc32 of the id's
    text modulo 4, held out at 2.  A null or empty text gets the score of a
    text without any known word; a null id is not held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    fitted = ToxicityModel().fit(labelled_sample(docs, labels, "toxic", max_rows=8192))
    scored = fitted.score((docs if documents is None else documents).select("doc_id", "text"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
