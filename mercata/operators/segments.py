"""Customer segmentation: standardized behaviour features, k-means and
Gaussian-mixture labels, and segmentation quality scores.

All k-means runs share their passes over the points: a task returns, for the
centres of every run, the sums of the points nearest to them.

Exact silhouette needs every pairwise distance.  Points are hashed into
blocks of at most ``block_rows``; each (block, block) pair is one group of an
``applyInPandas`` step that computes its distance matrix with NumPy and emits
per-point, per-segment distance sums.  Groups are bounded by twice the block
size, and the work is spread over all block pairs.  Calinski-Harabasz and
Davies-Bouldin come from per-segment aggregates and the (k x d) centroids.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.operators.encoding import fill_scale_sql, fit_tabular_stats

# The grouped NumPy step below runs on executors; ship it by value so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_FEATURES = [
    "recency_days",
    "frequency_orders",
    "monetary_value",
    "avg_order_value",
    "active_months",
    "avg_days_between_orders",
    "order_quantity_total",
    "distinct_products",
    "return_rate",
    "inactivity_ratio",
]


def standardized(df: DataFrame, features: Sequence[str] = SEGMENT_FEATURES, key: str = "CustomerID") -> DataFrame:
    """Median-filled, centred and population-std scaled features as a vector
    ``features`` and an array ``x``."""
    stats = fit_tabular_stats(df, list(features), [], scale=True)
    filled = SQLTransformer(statement=fill_scale_sql(stats)).transform(df)
    vec = VectorAssembler(inputCols=[f + "__f" for f in features], outputCol="features").transform(filled)
    return vec.select(key, *[c for c in df.columns if c != key and c not in features], "features").withColumn(
        "x", vector_to_array("features")
    )


Run = tuple[int, int]

#: So many points at a time are compared with a whole block, to bound the matrix of distances.
PAIR_ROWS = 200


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0.0)


def _nearest_sums(points: DataFrame, runs: dict[Run, np.ndarray]) -> dict[Run, tuple[np.ndarray, np.ndarray, float]]:
    """For the centres of every run: how many points are nearest to each, their sums, and the run's squared distances in all.

    One pass over the points serves all runs.
    """
    sets = list(runs.values())
    stacked, ends = np.vstack(sets), np.cumsum([len(c) for c in sets])
    dims = stacked.shape[1]

    def partial(batches):
        total = np.zeros((len(stacked), dims + 2))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            distances = _squared_distances(x, stacked)
            for end, centres in zip(ends, sets):
                own = distances[:, end - len(centres) : end]
                member = own.argmin(1)[:, None] == np.arange(len(centres))
                values = np.column_stack([x, np.ones(len(x)), own.min(1)])
                total[end - len(centres) : end] += member.T.astype(float) @ values
        yield pd.DataFrame({"centre": np.arange(len(total)), "s": list(total)})

    sums = points.select("x").mapInPandas(partial, "centre int, s array<double>").groupBy("centre").agg(
        F.array(*[F.sum(F.col("s")[j]) for j in range(dims + 2)]).alias("s")
    )
    total = np.zeros((len(stacked), dims + 2))
    for row in sums.collect():
        total[row.centre] = row.s
    parts = np.split(total, ends[:-1])
    return {run: (part[:, dims], part[:, :dims], float(part[:, dims + 1].sum())) for run, part in zip(runs, parts)}


def _far_points(points: DataFrame, runs: dict[Run, np.ndarray], costs: dict[Run, float], seed: int) -> dict[Run, np.ndarray]:
    """Add to each run about 2k points, drawn in proportion to their squared distance from its centres."""
    names = list(runs)

    def draw(batches):
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            for at, run in enumerate(names):
                share = _squared_distances(x, runs[run]).min(1) / max(costs[run], 1e-300)
                drawn = x[rng.random(len(x)) < 2 * run[0] * share]
                if len(drawn):
                    yield pd.DataFrame({"run": np.full(len(drawn), at, dtype="int32"), "x": list(drawn)})

    found = {run: [centres] for run, centres in runs.items()}
    for row in points.select("x").mapInPandas(draw, "run int, x array<double>").collect():
        found[names[row.run]].append(np.array([row.x]))
    return {run: np.vstack(parts) for run, parts in found.items()}


def _first_centres(candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k of the weighted candidates by k-means++, moved to the means of what is nearest to them."""
    centres = candidates[[rng.choice(len(candidates), p=weights / weights.sum())]]
    while len(centres) < k:
        far = _squared_distances(candidates, centres).min(1) * weights
        if far.sum() <= 0:
            break
        centres = np.vstack([centres, candidates[rng.choice(len(candidates), p=far / far.sum())]])
    for _ in range(30):
        member = (_squared_distances(candidates, centres).argmin(1)[:, None] == np.arange(len(centres))) * weights[:, None]
        size = member.sum(0)[:, None]
        centres = np.where(size > 0, member.T @ candidates / np.maximum(size, 1e-300), centres)
    return centres


def kmeans_sweep(
    points: DataFrame, ks: Sequence[int], restarts: int = 10, seed: int = 42, max_iter: int = 100
) -> dict[int, tuple[DataFrame, float]]:
    """For every k the best of ``restarts`` seeded k-means|| runs by within-cluster
    sum of squares: (points with ``segment_id``, its cost).

    All runs move on together, so the number of passes over the points is that
    of the longest run, however many there are.
    """
    cached = points.persist()
    starts = [np.array([r.x]) for r in cached.select("x").orderBy(F.rand(seed)).limit(restarts).collect()]
    runs = {(k, i): starts[i % len(starts)] for k in ks for i in range(restarts)}
    for step in range(2):
        costs = {run: cost for run, (_, _, cost) in _nearest_sums(cached, runs).items()}
        runs = _far_points(cached, runs, costs, seed + step)
    weights = {run: n for run, (n, _, _) in _nearest_sums(cached, runs).items()}
    moving = {run: _first_centres(c, weights[run], run[0], np.random.default_rng([seed, *run])) for run, c in runs.items()}

    best: dict[int, tuple[float, np.ndarray]] = {}
    for step in range(max_iter):
        still = {}
        for run, (n, sums, cost) in _nearest_sums(cached, moving).items():
            centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], moving[run])
            if step < max_iter - 1 and np.abs(centres - moving[run]).max() > 1e-9:
                still[run] = centres
            elif run[0] not in best or cost < best[run[0]][0]:
                best[run[0]] = (cost, centres)
        moving = still
        if not moving:
            break
    return {k: (_with_nearest(cached, centres), cost) for k, (cost, centres) in best.items()}


def _with_nearest(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Append the number of the nearest centre as ``segment_id``."""
    def distance(centre: np.ndarray) -> Column:
        return sum(((F.col("x")[j] - float(c)) * (F.col("x")[j] - float(c)) for j, c in enumerate(centre)), F.lit(0.0))

    ranked = [F.struct(distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return points.withColumn("segment_id", F.array_min(F.array(*ranked))["i"])


def kmeans_labels(points: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42, max_iter: int = 100) -> tuple[DataFrame, float]:
    """The best k-means run for one k, see ``kmeans_sweep``."""
    return kmeans_sweep(points, [k], restarts, seed, max_iter)[k]


def gmm_labels(points: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Hard labels of a full-covariance Gaussian mixture."""
    model = GaussianMixture(k=k, seed=seed, predictionCol="segment_id", probabilityCol="_gmm_p").fit(points)
    return model.transform(points).withColumn("segment_id", F.col("segment_id").cast("int")).drop("_gmm_p")


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """For every point of one block, its distances to another block's points summed by their segment."""
    ids = pd.factorize(pdf["_id"])[0]
    at_left = (pdf["_side"] == 0).to_numpy()
    if at_left.all() or not at_left.any():
        return pd.DataFrame({"_id": [], "_seg": [], "_s": [], "_n": []})
    right = pdf[~at_left]
    order = np.argsort(right["_seg"].to_numpy(), kind="stable")
    segs, starts, sizes = np.unique(right["_seg"].to_numpy()[order], return_index=True, return_counts=True)
    b, right_ids = np.vstack(right["x"].to_numpy())[order], ids[~at_left][order]
    a, left_ids, names = np.vstack(pdf["x"][at_left].to_numpy()), ids[at_left], pdf["_id"][at_left].to_numpy()
    out = []
    for i in range(0, len(a), PAIR_ROWS):
        part = slice(i, i + PAIR_ROWS)
        d = np.sqrt(_squared_distances(a[part], b))
        rows, cols = np.nonzero(left_ids[part, None] == right_ids)
        d[rows, cols] = 0.0
        n = np.tile(sizes, (len(d), 1))
        np.subtract.at(n, (rows, np.searchsorted(starts, cols, side="right") - 1), 1)
        out.append(pd.DataFrame({
            "_id": np.repeat(names[part], len(segs)), "_seg": np.tile(segs, len(d)),
            "_s": np.add.reduceat(d, starts, axis=1).ravel(), "_n": n.ravel(),
        }))
    return pd.concat(out, ignore_index=True)


def silhouette(labelled: DataFrame, key: str, segment: str, block_rows: int = 20_000) -> float | None:
    """Mean silhouette with Euclidean distance (0 for a singleton's point);
    null below two segments or when every point is its own segment."""
    pts = labelled.select(F.col(key).cast("string").alias("_id"), F.col(segment).cast("string").alias("_seg"), "x")
    n = pts.count()
    k = pts.select("_seg").distinct().count()
    if k < 2 or k >= n:
        return None
    # Every point is sent to each block, so there are few; but enough to share out the work on fewer points.
    blocks = max(math.ceil(n / block_rows), min(math.ceil(10 * n / block_rows), 8))
    tagged = pts.withColumn("_b", F.pmod(F.xxhash64("_id"), F.lit(blocks)))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    as_left = tagged.select("*", F.explode(others).alias("_o")).select(
        "_id", "_seg", "x", F.concat_ws(":", "_b", "_o").alias("_pair"), F.lit(0).alias("_side")
    )
    as_right = tagged.select("*", F.explode(others).alias("_o")).select(
        "_id", "_seg", "x", F.concat_ws(":", "_o", "_b").alias("_pair"), F.lit(1).alias("_side")
    )
    sums = (
        as_left.unionByName(as_right)
        .groupBy("_pair")
        .applyInPandas(_pair_sums, "_id string, _seg string, _s double, _n long")
        .groupBy("_id", "_seg")
        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    )
    own = pts.select("_id", F.col("_seg").alias("_own"))
    per = sums.join(own, "_id")
    mean = F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))
    scored = per.groupBy("_id").agg(
        F.max(F.when(F.col("_seg") == F.col("_own"), mean)).alias("a"),
        F.max(F.when(F.col("_seg") == F.col("_own"), F.col("_n"))).alias("n_own"),
        F.min(F.when(F.col("_seg") != F.col("_own"), mean)).alias("b"),
    )
    value = F.when(F.coalesce(F.col("n_own"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.coalesce((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")), F.lit(0.0))
    )
    return scored.agg(F.avg(value)).first()[0]


def centroid_scores(labelled: DataFrame, segment: str) -> tuple[float | None, float | None, int, int]:
    """Calinski-Harabasz and Davies-Bouldin from centroids; also (k, n)."""
    dims = len(labelled.select("x").first()["x"])
    agg = labelled.groupBy(segment).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("x")[j]).alias(f"m{j}") for j in range(dims)],
    ).collect()
    k = len(agg)
    n = sum(r["n"] for r in agg)
    if k < 2 or k >= n:
        return None, None, k, n
    cent = {r[segment]: np.array([r[f"m{j}"] for j in range(dims)]) for r in agg}
    sizes = {r[segment]: r["n"] for r in agg}
    overall = sum(cent[s] * sizes[s] for s in cent) / n
    between = sum(sizes[s] * float(((cent[s] - overall) ** 2).sum()) for s in cent)
    mapping = F.create_map(*[item for s in cent for item in (F.lit(s), F.array(*[F.lit(float(v)) for v in cent[s]]))])
    diff = F.zip_with(F.col("x"), mapping[F.col(segment)], lambda a, b: (a - b) * (a - b))
    sq = F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)
    within_rows = labelled.groupBy(segment).agg(F.sum(sq).alias("ss"), F.avg(F.sqrt(sq)).alias("s")).collect()
    within = sum(r["ss"] for r in within_rows)
    spread = {r[segment]: r["s"] for r in within_rows}
    ch = (between / (k - 1)) / (within / (n - k)) if within > 0 else None
    keys = list(cent)
    worst = []
    for i in keys:
        ratios = []
        for j in keys:
            if i == j:
                continue
            dij = float(np.sqrt(((cent[i] - cent[j]) ** 2).sum()))
            ratios.append((spread[i] + spread[j]) / dij if dij > 0 else math.inf)
        worst.append(max(ratios))
    db = float(np.mean(worst))
    return ch, db, k, n


def segmentation_quality(labelled: DataFrame, key: str, segment: str, squared: bool = False) -> dict:
    """silhouette, Calinski-Harabasz, Davies-Bouldin and 1 / (1 + DB).

    With ``squared`` distances the silhouette comes from per-segment sums in
    one pass instead of from all pairs of points; ``segment`` must be a number.
    """
    ch, db, k, n = centroid_scores(labelled, segment)
    if k < 2 or k >= n:
        return {"n_segments": k, "silhouette": None, "calinski_harabasz": None, "davies_bouldin": None, "db_score": None}
    if squared:
        sil = ClusteringEvaluator(predictionCol=segment).evaluate(labelled)
    else:
        sil = silhouette(labelled, key, segment)
    return {
        "n_segments": k,
        "silhouette": sil,
        "calinski_harabasz": ch,
        "davies_bouldin": db,
        "db_score": 1 / (1 + db) if db is not None else None,
    }
