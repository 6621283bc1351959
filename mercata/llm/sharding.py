"""Shuffle a table uniformly into shards whose row counts differ by one at most.

Rows lie in many parts.  How many rows each part sends to each shard is drawn
first: the whole matrix of counts has the law that a uniform shuffle of all
rows would give it, and its columns add up to the exact shard sizes.  Then each
part permutes its own rows and deals them out by its counts, rows move to their
shards, and each shard permutes what has arrived.

Nobody holds the matrix.  A seeded tree over the parts halves them again and
again and draws how many places of each shard go to either half, so a part finds its own
counts by walking down to itself.  All draws and orders hang on the seed and
the rows alone, so a task that is run again deals the same rows to the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.sources.sinks import write_table

#: There are at least so many parts, and one more for every so many rows.
LEAST_PARTS, PART_ROWS = 256, 1 << 16


def hypergeometric(share: float, good: int, bad: int, draws: int) -> int:
    """The number of good ones among ``draws`` of ``good + bad``, at the quantile ``share``.

    Probabilities are added up around the mode; what lies twelve standard
    deviations off is beyond the precision of ``share``.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = 12 + int(12 * np.sqrt(draws * (good / total) * (bad / total) * ((total - draws) / max(total - 1, 1))))
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    here = k[:-1]
    steps = np.log((good - here) * (draws - here)) - np.log((here + 1) * (bad - draws + here + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(sums, share * sums[-1], "right"), len(k) - 1)])


def part_counts(sizes: np.ndarray, room: np.ndarray, part: int, seed: int) -> np.ndarray:
    """How many rows of ``part`` go to each shard.

    ``sizes`` are the row counts of all parts and ``room`` those of all shards;
    both add up to the same number.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    first, end, room = 0, len(sizes), room.copy()
    while end - first > 1:
        middle = (first + end) // 2
        draws, rest = int(before[middle] - before[first]), int(room.sum())
        left = np.zeros_like(room)
        for shard, share in enumerate(np.random.default_rng([seed, first, end]).random(len(room))):
            good = int(room[shard])
            left[shard] = hypergeometric(share, good, rest - good, draws)
            draws, rest = draws - int(left[shard]), rest - good
        if part < middle:
            room, end = left, middle
        else:
            room, first = room - left, middle
    return room


def _place(by: list[str], order: list[str]) -> Column:
    """Number of a row from 0 in its group."""
    return (F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1).cast("long")


def shard_rows(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Every order of all rows over all places is equally likely, whatever the
    number of rows; with fewer rows than shards, some shards stay empty.  Rows
    that are equal in every column share a part and may swap places.  Columns
    of the names ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    hashed = [F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind]
    keyed = rows.withColumns({f"_key{k}": F.xxhash64(F.lit(seed), F.lit(k), *hashed) for k in (0, 1)})
    n = keyed.count()
    n_parts = LEAST_PARTS + n // PART_ROWS
    keyed = keyed.withColumn("_part", F.pmod("_key0", F.lit(n_parts)))
    sizes = np.zeros(n_parts, np.int64)
    for part, size in keyed.groupBy("_part").count().collect():
        sizes[part] = size
    room = n // n_shards + (np.arange(n_shards) < n % n_shards)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [np.cumsum(part_counts(sizes, room, part, seed)) for part in batch["id"]]
            yield pd.DataFrame({"_part": batch["id"], "_ends": ends})

    counts = rows.sparkSession.range(n_parts).mapInPandas(draw, "_part long, _ends array<long>")
    placed = keyed.withColumn("_place", _place(["_part"], ["_key0", "_key1"])).join(counts, "_part")
    dealt = placed.withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place"))))
    dealt = write_table(dealt.withColumn("_part", F.pmod("_key1", F.lit(n_parts))).drop("_ends", "_place"), "dealt-rows")

    # A shard is permuted in parts as well, so that no task orders a whole shard.
    arrived = dealt.groupBy("shard", "_part").count()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    arrived = arrived.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    slot = F.col("_before") + _place(["shard", "_part"], ["_key1", "_key0"])
    return dealt.join(arrived, ["shard", "_part"]).withColumn("slot", slot).select(*rows.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to its own folder below ``path``, its files in the order of the slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in 40 shards of equal row counts.

    ``size`` is the length of the text in bytes and 16 more; ``text_crc32``
    lets a reader check a text against its place.  A null text has no bytes.
    ``grown_shard`` is null: shuffled anew for more shards, every row may move.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    light = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(light, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
