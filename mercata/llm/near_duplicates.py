"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its distinct runs of ``words`` words.  Of each
set's minima under many hash functions only the low bits are kept, packed into
a few machine words.  Sets that agree on a whole band of minima become
candidates; their similarity is estimated by counting equal positions in the
packed words, corrected for the chance that low bits collide.  What the
estimate leaves is confirmed on the full sets.

Groups of candidates are compared in blocks of bounded size, and a block hands
on only the links that hold its similar documents together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.components import components
from mercata.llm.hashing import WHITE_SPACE, mix, runs, word_hashes
from mercata.sources.sinks import write_table

MINIMA, BITS = 128, 4
BAND_ROWS = 5
BANDS = MINIMA // BAND_ROWS
#: Standard deviations by which an estimate may fall short before a pair is dropped.
SLACK = 4.5
#: Documents and shingles in one block of a group.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 20
#: Sets with at least one in this many of all rows are joined by broadcast, so there are no more of them than this.
MOST_FREQUENT = 1000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of runs of rows, with the bounds of each row.

    A text with fewer than ``words`` words has one shingle, its whole sequence.
    """
    for first, end, hashes, bounds in word_hashes(texts, WHITE_SPACE):
        got, limits = runs(hashes, bounds, tuple(range(words)))
        sets = [got[a:b] for a, b in zip(limits, limits[1:])]
        for row in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words)):
            own = hashes[bounds[row] : bounds[row + 1]]
            sets[row] = runs(own, np.array([0, len(own)]), tuple(range(len(own))))[0]
        sets = [np.unique(x) for x in sets]
        yield first, end, np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima of each non-empty set under ``MINIMA`` hash functions, one row per set."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    keys = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, MINIMA)
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((MINIMA, len(starts)), np.uint32)
    for k in range(MINIMA):
        np.minimum.reduceat((short ^ keys[0, k]) * (keys[1, k] | np.uint32(1)), starts, out=out[k])
    return out.T


def _pack(minima: np.ndarray) -> np.ndarray:
    """The low ``BITS`` bits of every minimum, 16 minima in each 64-bit word."""
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def _bands(minima: np.ndarray) -> np.ndarray:
    rows = minima[:, : BANDS * BAND_ROWS].reshape(len(minima), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(minima), 0)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row of (doc_id, text): set size, a 128-bit digest of the set, packed low bits, band keys.

    The digest and bands of an empty set are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, values, bounds in shingle_sets(batch.column("text"), words):
                size = np.diff(bounds)
                full = size > 0
                packed, keys, digest = [None] * len(size), [None] * len(size), [None] * len(size)
                if full.any():
                    minima = _minima(values, bounds)
                    sums = [np.add.reduceat(x, bounds[:-1][full]) for x in (values, mix(values ^ np.uint64(BITS)))]
                    for row, p, b, d in zip(np.flatnonzero(full), _pack(minima), _bands(minima), np.stack(sums, 1)):
                        packed[row], keys[row], digest[row] = p.tobytes(), b, d.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(size, pa.int64()),
                        pa.array(digest, pa.binary()),
                        pa.array(packed, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "packed", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, packed binary, bands array<long>"
    )


def likely(packed: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Estimated similarity of every row of ``packed`` to every row of ``other``; 0 where it rules a link out."""
    equal = np.zeros((len(packed), len(other)), np.int32)
    ones = np.uint64(0x1111111111111111)
    for word in range(packed.shape[1]):
        differ = packed[:, None, word] ^ other[None, :, word]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        equal += 16 - np.bitwise_count(differ & ones)
    chance = 2.0**-BITS
    share = threshold + (1 - threshold) * chance
    least = threshold - SLACK * np.sqrt(share * (1 - share) / MINIMA) / (1 - chance)
    estimate = (equal / MINIMA - chance) / (1 - chance)
    return np.where(estimate >= least, estimate, 0)


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """Gather the members of each group in lists: one list, or one for every two of its ``n_blocks`` blocks.

    A list's key is a single value, so that the lists of a large group go to many tasks.
    """
    dealt = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    dealt = dealt.where("own != other or n_blocks = 1")
    columns = [c for c in members.columns if c not in (group, "n_blocks")]
    pair = F.struct(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return dealt.groupBy(pair.alias("pair")).agg(F.collect_list(F.struct(*columns)).alias("members"))


def _clusters(ids: np.ndarray, estimate: np.ndarray) -> list[tuple[int, int]]:
    """Links from every id to the smallest that it reaches over likely pairs.

    Bands of one group then mostly agree on their links.
    """
    order = np.argsort(ids)
    ids, near = ids[order], (estimate > 0)[np.ix_(order, order)] | np.eye(len(ids), dtype=bool)
    label = np.arange(len(ids))
    while True:
        low = np.where(near, label[None, :], len(ids)).min(axis=1)
        low = low[low]
        if (low == label).all():
            return [(ids[k], ids[j]) for k, j in enumerate(label) if k != j]
        label = low


def _forest(ids: np.ndarray, estimate: np.ndarray, holds: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Links that join all rows which confirmed pairs connect; the likeliest pairs are tried first.

    Pairs that are already connected need no test.
    """
    root = np.arange(len(ids))
    i, j = np.nonzero(np.triu(estimate, 1))
    order = np.argsort(-estimate[i, j], kind="stable")
    links = []
    for start in range(0, len(order), 1024):
        part = order[start : start + 1024]
        for k in part[root[i[part]] != root[j[part]]]:
            a, b = i[k], j[k]
            if root[a] != root[b] and holds(a, b):
                links.append((ids[a], ids[b]))
                root[root == root[b]] = root[a]
    return links


def _alike(one: np.ndarray, two: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``threshold``, given to the hundredth, or more."""
    if min(len(one), len(two)) < threshold * max(len(one), len(two)) - 1:
        return False
    union = len(np.union1d(one, two))
    return 100 * (len(one) + len(two) - union) >= round(100 * threshold) * union


def _compare(lists: DataFrame, threshold: float, exact: bool) -> DataFrame:
    """Links (a, b) within each list of members, by estimate or on the full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            rows, bounds = column.flatten(), np.cumsum([0, *column.value_lengths().to_pylist()])
            ids = rows.field("id").to_numpy(zero_copy_only=False)
            packed = np.frombuffer(b"".join(rows.field("packed").to_pylist()), np.uint64).reshape(len(ids), -1)
            links: list[tuple[int, int]] = []
            for a, b in zip(bounds, bounds[1:]):
                estimate = likely(packed[a:b], packed[a:b], threshold)
                if exact:
                    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("shingles").slice(a, b - a)]
                    links += _forest(ids[a:b], estimate, lambda i, j: _alike(sets[i], sets[j], threshold))
                else:
                    links += _clusters(ids[a:b], estimate)
            got = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(got[:, 0]), pa.array(got[:, 1])], ["a", "b"])

    return lists.select("members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    One row per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept``.  A null or empty text
    has no shingle and is linked with nothing.  Rows that repeat an id are one
    document, each with the set of its own text.  Tables with a row for each
    document or group are joined by merging, so that none passes through the driver.
    """
    signed = write_table(signatures(docs, words), "signatures")
    sets = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_rows"))
    firsts = signed.join(sets.withColumn("doc_id", F.col("id")).hint("merge"), ["digest", "doc_id"])
    first = write_table(firsts.dropDuplicates(["digest"]).drop("doc_id", "n_rows"), "distinct-sets")

    bands = first.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("id").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = shared.where("low != high").select("band", F.ceil(F.col("n") / BLOCK_DOCS).alias("n_blocks"))
    members = bands.join(shared.hint("merge"), "band").join(first.select("id", "packed").hint("merge"), "id")
    guessed = components(_compare(_blocks(members, "band"), threshold, exact=False))

    found = guessed.join(first.select("id", "packed", "n_shingles").hint("merge"), "id")
    blocks = found.groupBy("component").agg(
        F.greatest(F.ceil(F.count("id") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks")
    )
    placed = found.join(blocks.hint("merge"), "component").select("id", "component", "packed", "n_blocks")
    full = _full_sets(docs, guessed.select("id"), words).join(placed.hint("merge"), "id")
    linked = components(_compare(_blocks(full, "component"), threshold, exact=True))

    groups = sets.join(linked.hint("merge"), "id", "left").select("digest", "n_rows", F.coalesce("component", "id").alias("component_id"))
    out = _name_groups(signed.select("doc_id", "n_shingles", "digest"), write_table(groups, "groups"))
    return out.withColumn("kept", F.expr("doc_id <=> component_id"))


def _name_groups(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every document the ``component_id`` of its set; one without a set keeps its own id.

    Sets that hold a share of all rows each are few, so they are broadcast
    and their copies stay where they are; only the other rows are shuffled.
    """
    frequent = F.col("n_rows") * MOST_FREQUENT >= signed.count()
    hot = F.broadcast(groups.where(frequent))
    columns = ["doc_id", "n_shingles", "component_id"]
    rest = signed.join(hot, "digest", "left_anti").where("digest is not null").join(groups.where(~frequent).hint("merge"), "digest")
    empty = signed.where("digest is null").withColumn("component_id", F.col("doc_id"))
    return signed.join(hot, "digest").select(columns).union(rest.select(columns)).union(empty.select(columns))


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes (id, shingles) of the wanted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, values, bounds in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, end - first), pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["id", "shingles"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    return texts.mapInArrow(run, "id long, shingles binary")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by runs of four words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
