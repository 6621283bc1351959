"""Group spelling variants: words that are one edit apart, led by the common one.

An inserted or deleted letter changes one letter count by one, and a replaced
letter changes two, so near words lie at an L1 distance of two at most in the
space of letter counts.  A k-d tree over these vectors is cut for each word
length.  A word goes to its own leaf, and to each other leaf whose box lies
within that distance; there its vector is compared, and of what remains the order of the letters
is verified.

The upper part of each tree comes from a bounded sample of words and spreads
leaves over tasks; each task cuts its leaf further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.exact_copies import folded
from mercata.sources.sinks import write_table

#: Words in the sample that shapes the upper trees, words for one task's leaf, and words that are compared at once.
SAMPLE_WORDS, TASK_WORDS, LEAF_WORDS = 200_000, 4096, 32
#: Letters a-z have a count each; all others share six.  Counts above four are equal.
LETTERS, LEVELS = 32, 4

#: A leaf's number, or a letter, a count, and the trees of words with at most and with more than that count.
Tree = int | tuple[int, int, "Tree", "Tree"]

#: How a word came to a leaf.  A pair of one length is found once: by the word that has less of the
#: letter that first parts them, which then may have more of one other letter.
OWN, MORE, SWAPPED, SHORTER, LONGER = range(5)


def characters(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row each, filled up with zeros."""
    return np.frombuffer("".join([w.ljust(width, "\0") for w in words]).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    row, at = np.nonzero(letters)
    code = letters[row, at].astype(np.int64)
    code = np.where((code >= 97) & (code <= 122), code - 97, 26 + code % 6)
    counts = np.bincount(row * LETTERS + code, minlength=len(letters) * LETTERS)
    return np.minimum(counts, LEVELS).astype(np.uint8).reshape(-1, LETTERS)


def grow(counts: np.ndarray, leaf_words: float, number: Iterator[int]) -> Tree:
    """Cut the vectors at the letter and count that come closest to halving them."""
    if len(counts) > leaf_words:
        above = np.stack([np.count_nonzero(counts > level, axis=0) for level in range(LEVELS)])
        level, letter = np.unravel_index(np.argmin(np.abs(above - len(counts) / 2)), above.shape)
        if 0 < above[level, letter] < len(counts):
            high = counts[:, letter] > level
            return int(letter), int(level), grow(counts[~high], leaf_words, number), grow(counts[high], leaf_words, number)
    return next(number)


def reach(tree: Tree, counts: np.ndarray, rows: np.ndarray, came: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every leaf with the rows whose near words may lie there, and how each of them came."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows, came
        return
    letter, level, low, high = tree
    count = counts[rows, letter]
    above = count > level
    up, down = (count == level) & (came % 3 == OWN), (count == level + 1) & (came == MORE)
    yield from reach(low, counts, np.concatenate([rows[~above], rows[down]]), np.concatenate([came[~above], came[down] + 1]))
    yield from reach(high, counts, np.concatenate([rows[above], rows[up]]), np.concatenate([came[above], came[up] + 1]))


def one_edit(words: np.ndarray, others: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each word of one length and its other word are one edit apart.

    Where ``shorter`` holds, the other word has one letter less.
    """
    replaced = np.count_nonzero(words != others, axis=1) == 1
    ahead = np.argmax(words != others, axis=1)
    shifted = (words[:, 1:] == others[:, :-1]) | (np.arange(words.shape[1] - 1) < ahead[:, None])
    return np.where(shorter, shifted.all(axis=1), replaced)


def near_pairs(letters: np.ndarray, came: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, of which the first lies in this leaf as its own."""
    counts = letter_counts(letters)
    # One bit for each count that a letter reaches, so the distance is the number of unequal bits.
    bits = np.packbits(counts[:, :, None] > np.arange(LEVELS, dtype=np.uint8), axis=None).view(np.uint64).reshape(len(counts), -1)
    tree = grow(counts[came == OWN], LEAF_WORDS, iter(range(len(counts))))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for _, rows, state in reach(tree, counts, np.arange(len(counts)), came):
        own, limit = rows[state == OWN], np.where(state >= SHORTER, 1, 2)
        for start in range(0, len(own), 1024):
            part = own[start : start + 1024]
            apart = np.bitwise_count(bits[part, None] ^ bits[rows]).sum(axis=2)
            i, j = np.nonzero(apart <= limit)
            once = (state[j] != OWN) | (part[i] < rows[j])
            i, j = part[i[once]], rows[j[once]]
            near = one_edit(letters[i], letters[j], came[j] >= SHORTER)
            found.append((i[near], j[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _near_words(leaf: pa.Table) -> pa.Table:
    """For each word of a leaf that has near ones there: their number and the most frequent of them."""
    words, n, came = leaf.column("word").to_pylist(), leaf.column("n").to_numpy(), leaf.column("came").to_numpy()
    i, j = near_pairs(characters(words, max(map(len, words))), came) if (came == OWN).any() else np.zeros((2, 0), np.int64)
    word, other = np.concatenate([i, j]), np.concatenate([j, i])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[other], -n[other], word))
    word, other = word[order], other[order]
    ends, first, counts = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    columns = [pa.array([words[k] for k in ends], pa.string()), pa.array(counts, pa.int64()), pa.array([words[k] for k in best], pa.string()), pa.array(n[best], pa.int64())]
    return pa.Table.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Number of words one edit away from each of (word, n), and the most frequent of them.

    ``words`` has each word once.  Words that have no near one have no row.
    """
    total = words.count()
    sampled = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE_WORDS
    by_length: dict[int, list[str]] = {}
    for row in words.where(sampled).select("word").collect():
        by_length.setdefault(len(row.word), []).append(row.word)
    leaf_words = max(TASK_WORDS * min(1, SAMPLE_WORDS / max(total, 1)), 16)
    trees = {
        size: grow(letter_counts(characters(sorted(sample), size)), leaf_words, iter(range(len(sample))))
        for size, sample in by_length.items()
    }

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = np.array(batch.column("word").to_pylist(), object)
            n, sizes = batch.column("n").to_numpy(), np.array([len(w) for w in given])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                counts = letter_counts(characters(list(given[at]), size))
                for length, came in ((size, OWN), (size + 1, SHORTER)):
                    for leaf, rows, state in reach(trees.get(length, 0), counts, np.arange(len(at)), np.full(len(at), came)):
                        columns = [np.full(len(rows), length), np.full(len(rows), leaf), given[at[rows]], n[at[rows]], state]
                        kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int32())
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["length", "leaf", "word", "n", "came"])

    routed = words.select("word", F.col("n").cast("long")).mapInArrow(route, "length int, leaf int, word string, n long, came int")
    near = routed.groupBy("length", "leaf").applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("_first")).select(
        "word", "n_near", F.col("_first.form").alias("form"), (-F.col("_first.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: (word, root).  Each step doubles the way that is covered."""
    roots = write_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = write_table(roots.join(onward, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return roots


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """Tie each word of (word, n) to the usual spelling it is a variant of.

    A word's ``form`` is its most frequent near word (ties: the smallest), if
    that occurs at least ``times`` as often, else null; ``root`` is where forms
    lead in the end, ``n_near`` the number of near words.  Forms grow more
    frequent at every step, so they never run in a circle.  ``words`` has each
    word once; null and empty words have no row.
    """
    words = write_table(words.select("word", "n").where("word != ''"), "words")
    near = words.join(near_words(words), "word", "left")
    formed = F.col("form_n") >= times * F.col("n")
    found = near.select(
        "word", F.when(formed, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n")
    )
    found = write_table(found, "spelling-forms")
    named = found.join(_roots(found.where("form is not null")), "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """Every unbroken run of at least ``least`` Latin letters in (doc_id, text), A-Z in lower case: (doc_id, word)."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", folded("word").alias("word"))


def frequent_words(runs: DataFrame, least_letters: int, least_n: int) -> DataFrame:
    """Words with at least so many letters and occurrences: (word, n)."""
    counted = runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_n)
