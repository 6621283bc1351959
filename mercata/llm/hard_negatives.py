"""Hard negatives: rows of another label that score almost as high as a true match.

A score is the inner product of two vectors whose components are whole
256ths.  Anchors are searched for in blocks of bounded size, and each block
is joined with all rows above a threshold per anchor:

* Components are taken in slabs.  A row is listed under a slab only while the
  norm of what follows could still reach the lowest threshold; later slabs are
  left out of the index.
* Partial scores are added up slab by slab over the rows listed there.
* A pair goes on only if the norms of what was left out could lift it over its
  anchor's threshold; then its score is completed exactly.

Thresholds start high, where few pairs pass, and are lowered for those anchors
alone whose windows have not filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.sources.sinks import write_table

#: Anchors that are sent to all tasks at a time, and rows of the sample that sets the first thresholds.
BLOCK_ANCHORS, SAMPLE_ROWS = 4096, 4096
#: Components in a slab, and rows that are scored at a time.
SLAB, CHUNK = 8, 1024


@dataclass
class Rows:
    """Rows with a vector; components are whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, at: np.ndarray | slice) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])


def read_rows(table: pa.RecordBatch | pa.Table, width: int | None = None) -> Rows:
    """Rows whose vector and all its components are known and finite.

    Vectors are filled up with zeros, or cut, to ``width``, by default the longest one.
    """
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    good = column.is_valid().to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    width = max(sizes, default=0) if width is None else width
    vectors = np.zeros((len(sizes), width))
    fits = (at < width) & good[row]
    vectors[row[fits], at[fits]] = np.floor(256 * values[fits])
    ids, labels = (table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy() for name in ("id", "label"))
    return Rows(ids[good], labels[good], vectors[good])


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what each slab and all later ones hold; 0 behind the last."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], SLAB), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


def threshold_join(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (anchor, row, score) that reach the anchor's ``least`` score."""
    if not anchors.size or not rows.size:
        a, r = np.nonzero(np.broadcast_to((least <= 0)[:, None], (len(anchors), len(rows))))
        return a, r, np.zeros(len(a))
    anchor_rest, row_rest = _rest_norms(anchors), _rest_norms(rows)
    # Whole scores leave half a point for rounding.
    listed = (row_rest[:, :-1] * anchor_rest[:, :-1].max(axis=0) >= least.min() - 0.5).sum(axis=1)
    order = np.argsort(-listed, kind="stable")
    rows, row_rest, listed = rows[order], row_rest[order], listed[order]
    partial = np.zeros((len(anchors), len(rows)))
    for slab in range(row_rest.shape[1] - 1):
        n, part = int(np.searchsorted(-listed, -slab)), slice(slab * SLAB, (slab + 1) * SLAB)
        partial[:, :n] += anchors[:, part] @ rows[:n, part].T
    reach = partial + anchor_rest[:, listed] * row_rest[np.arange(len(rows)), listed]
    a, r = np.nonzero(reach >= least[:, None] - 0.5)
    scores = partial[a, r]
    for slab in np.unique(listed[r]):
        at, part = np.flatnonzero(listed[r] == slab), slice(slab * SLAB, None)
        scores[at] += np.einsum("ij,ij->i", anchors[a[at], part], rows[r[at], part])
    passed = scores >= least[a]
    return a[passed], order[r[passed]], scores[passed]


def _search(
    rows: DataFrame, anchors: Rows, low: np.ndarray, high: np.ndarray, open_: np.ndarray, same_label: bool, most: int
) -> DataFrame:
    """For each anchor and open window, the first ``most`` rows that score from ``low`` to ``high``.

    Returns ``anchor`` and ``window`` as positions, ``id``, ``score`` and ``rank`` from 1.
    """
    searched = np.flatnonzero(open_.any(axis=1))
    queries, low, high, open_ = anchors.take(searched), low[searched], high[searched], open_[searched]
    low = np.where(open_, low, np.inf)
    least = low.min(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = read_rows(batch, queries.vectors.shape[1])
            for start in range(0, len(given.ids), CHUNK):
                part = given.take(slice(start, start + CHUNK))
                a, r, scores = threshold_join(queries.vectors, least, part.vectors)
                fits = (queries.labels[a] == part.labels[r]) == same_label
                fits &= queries.ids[a] != part.ids[r]
                a, ids, scores = a[fits], part.ids[r[fits]], scores[fits]
                order = np.lexsort((ids, -scores, a))
                a, ids, scores = a[order], ids[order], scores[order]
                for window in range(low.shape[1]):
                    at = np.flatnonzero((scores >= low[a, window]) & (scores <= high[a, window]))
                    at = at[np.arange(len(at)) - np.searchsorted(a[at], a[at]) < most]
                    columns = [searched[a[at]], np.full(len(at), window), ids[at], scores[at].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "id", "score"])

    found = rows.mapInArrow(run, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def fill_windows(
    rows: DataFrame, anchors: Rows, levels: list[np.ndarray], high: np.ndarray, same_label: bool, most: int
) -> DataFrame:
    """Search every anchor's windows, with lower thresholds for those that did not fill.

    ``levels`` are thresholds from high to low, each one per anchor and window; the last are final.
    An infinite one leaves its window out.
    """
    open_, parts = np.isfinite(high) | np.isposinf(high) & (levels[-1] < np.inf), []
    for k, low in enumerate(levels):
        found = write_table(_search(rows, anchors, low, high, open_, same_label, most), "negative-windows")
        if k + 1 < len(levels):
            full = found.where(F.col("rank") == most).select("anchor", "window")
            parts.append(found.join(full, ["anchor", "window"], "left_semi"))
            done = np.array(full.collect(), np.int64).reshape(-1, 2)
            open_[done[:, 0], done[:, 1]] = False
            if not open_.any():
                break
        else:
            parts.append(found)
    return reduce(DataFrame.unionByName, parts)


def _first_thresholds(anchors: Rows, sample: Rows, most: int) -> list[np.ndarray]:
    """The best and the ``most``-th best score of each anchor's own label in a sample.

    No threshold below the second is ever needed, because all rows hold those
    of the sample.
    """
    width = anchors.vectors.shape[1]
    scores = anchors.vectors @ sample.vectors[:, :width].T
    scores[(anchors.labels[:, None] != sample.labels) | (anchors.ids[:, None] == sample.ids)] = -np.inf
    scores = np.pad(scores, ((0, 0), (0, most)), constant_values=-np.inf)
    best = -np.partition(-scores, most - 1, axis=1)[:, :most]
    return [best.max(axis=1)[:, None], best.min(axis=1)[:, None]]


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, margin: float = 0.8) -> DataFrame:
    """Mine hard negatives for the rows of (id, label, vector) that ``anchor`` selects.

    An anchor's positives are the ``positives`` best-scoring other rows of its
    label.  For each of them, the ``negatives`` best rows of other labels are
    returned that score no more than it and at least ``margin`` (in
    hundredths) times as much; ties go to the smaller id.  Rows without an id,
    a label or a vector of finite components take no part.  A shorter vector
    counts as filled up with zeros.  Of rows that repeat an anchor's id, one is
    the anchor, and none is its positive or negative.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").where("id is not null and label is not null and vector is not null")
    chosen = write_table(rows.where(anchor), "anchors")
    n_rows, n_anchors = rows.count(), chosen.count()
    sampled = F.pmod(F.xxhash64("id"), F.lit(max(n_rows, 1))) < SAMPLE_ROWS
    sample_table = rows.where(sampled).toArrow()
    share = round(100 * margin)
    blocks = -(-n_anchors // BLOCK_ANCHORS)
    mined = []
    for block in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        anchors = read_rows(table)
        anchors = anchors.take(np.lexsort((*anchors.vectors.T[::-1], anchors.labels, anchors.ids)))
        anchors = anchors.take(np.unique(anchors.ids, return_index=True)[1])
        if not len(anchors.ids):
            continue
        levels = _first_thresholds(anchors, read_rows(sample_table, anchors.vectors.shape[1]), positives)
        best = fill_windows(rows, anchors, levels, np.full((len(anchors.ids), 1), np.inf), True, positives).collect()
        top, top_ids = np.full((len(anchors.ids), positives), -np.inf), np.zeros((len(anchors.ids), positives), np.int64)
        for row in best:
            top[row.anchor, row.rank - 1], top_ids[row.anchor, row.rank - 1] = row.score, row.id
        # Below zero, no score lies between a positive's and its margin.
        top[top < 0] = -np.inf
        floor = np.ceil(share * np.where(np.isfinite(top), top, 0) / 100)
        halfway = np.ceil((floor + np.where(np.isfinite(top), top, 0)) / 2)
        found = fill_windows(rows, anchors, [halfway, floor], top, False, negatives)
        anchor_at, positive_at = np.nonzero(np.isfinite(top))
        known = pa.table(
            {
                "anchor": anchor_at,
                "window": positive_at,
                "anchor_id": anchors.ids[anchor_at],
                "positive_id": top_ids[anchor_at, positive_at],
                "positive_score": top[anchor_at, positive_at].astype(np.int64),
            }
        )
        named = found.join(F.broadcast(spark.createDataFrame(known)), ["anchor", "window"])
        mined.append(named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    if not mined:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, mined)
