"""Mix the sources of a corpus to target weights.

Each source gets a share of a word budget in proportion to its weight, but no
more than its own words times a largest number of epochs; what full sources
can't take goes to the others by weight.  The words of a source are then taken
in whole passes, and the rest of its target in the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.sources.sinks import write_table

#: Ranges of the hash order of a source, so that no task ranks a whole source.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null.

    Each word shrinks to one letter, so no list of a long text's words is made.
    """
    words = F.ltrim(F.col(text), F.lit(" \t\n\x0b\f\r"))
    marks = F.regexp_replace(words, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` words to a table with one row per source, its ``source_size`` and ``weight``.

    Sources without words or without a positive weight get 0.  A budget beyond
    what all sources hold fills each of them.
    """
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    room = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    level, n_full = 0.0, -1
    while True:
        full = room <= level * weight
        now = sources.agg(
            F.count_if(full).alias("n"),
            F.sum(F.when(full, room).otherwise(0.0)).alias("room"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("weight"),
        ).first()
        if now.n == n_full or not now.weight:
            break
        level, n_full = (budget - now.room) / now.weight, now.n
    target = F.when(full, room).otherwise(level * weight)
    return sources.withColumn("target", F.greatest(target, F.lit(0.0)))


def _order(seed: int) -> Column:
    """A hash of 63 bits, never negative, so that its high bits and its value sort alike."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def take_words(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Say how many words the mix takes of each document, repeats counted.

    ``docs`` has doc_id, source and size; ``targets`` one row per source with
    source_size and target.  Every document is taken ``target / source_size``
    times, rounded down.  The rest of the target takes documents once more in
    hash order; the last of them gives only the words that are still missing.
    Adds ``source_size``, ``target``, ``whole`` (passes) and ``taken``.
    """
    dealt = docs.withColumn("_order", _order(seed))
    dealt = dealt.withColumn("_slice", F.shiftrightunsigned("_order", 51))
    slices = dealt.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    per_slice = _with_source(slices, targets).withColumn("whole", whole.cast("long"))
    joined = _with_source(dealt, per_slice, "_slice")
    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    once_more = F.greatest(F.least(rest - start, F.col("size")), F.lit(0))
    taken = joined.withColumn("taken", F.col("whole") * F.col("size") + once_more)
    return taken.drop("_slice", "_before", "_order")


def _with_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Join on ``source``, null meeting null, and on the columns named in ``also``."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in ("source", *also)})
    same = left["source"].eqNullSafe(right["_right_source"])
    for c in also:
        same &= left[c] == right[f"_right_{c}"]
    return left.join(right, same).drop(*[c for c in right.columns if c.startswith("_right_")])


def mix_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, exponent: float = 0.8, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    A source weighs its number of words to the power ``exponent``, which lifts
    small sources; the mix holds ``share`` times the corpus's words.  A
    document comes back once for every pass that takes it; one that is taken in
    part comes back whole.  Texts aren't shuffled: each source's table row says
    up to which hash its documents are taken once more.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    sized = write_table(sized, "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = write_table(sources.withColumn("weight", F.pow("source_size", F.lit(exponent))), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    taken = take_words(sized, fill_targets(sources, budget, max_epochs), seed)
    last = F.max(F.when(F.col("taken") > F.col("whole") * F.col("size"), _order(seed))).alias("_last")
    rule = taken.groupBy("source").agg(F.first("whole").alias("_whole"), last)
    passes = F.col("_whole") + F.when(_order(seed) <= F.col("_last"), 1).otherwise(0)
    mixed = _with_source(docs, rule).where(passes > 0)
    return mixed.withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), passes))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes of each document, for 150% of all words and 2 epochs at most.

    Sources in code-point order, null last, weigh 3, 1, 2, and so on again.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = write_table(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = write_table(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (position - 1) % 3 + 1)), "sources")
    budget = 1.5 * (sources.agg(F.sum("source_size")).first()[0] or 0)
    taken = take_words(sized, fill_targets(sources, budget, max_epochs=2))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
