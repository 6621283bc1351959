"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few measures.  A mergeable quantile sketch of each
measure is kept per language and source, and a document is dropped if one of
its measures lies far outside the middle half of its group.  Small groups take
the merged sketches of their language, and small languages those of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.sinks import write_table

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Measures and by how much a document may always exceed the upper quartile.
SLACK = {"symbol_share": 0.02, "capital_share": 0.2, "repeated_line_share": 0.2, "repeated_word_share": 0.1, "word_length": 2.0}
#: Spreads between the quartiles by which a document may lie above the upper one.
REACH = 3.0
#: Documents that a group needs for thresholds of its own.
LEAST_DOCS = 100
WINDOW = 5


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: words, their characters, symbols, repeated lines and words.

    A word counts as repeated if it lies in a run of five words that the text
    holds twice or more.  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE, "") != "")
    out = docs.select("doc_id", "lang", "source", text.alias("text"), F.transform(words, lambda w: F.xxhash64(w)).alias("w"), lines.alias("lines"))
    last = F.size("w") - WINDOW
    runs = F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(*[F.get("w", k + j) for j in range(WINDOW)]))
    out = out.withColumn("runs", F.when(last > 0, runs))
    repeated = F.size(F.array_distinct("runs")) < F.size("runs")
    out = out.withColumn("placed", F.when(repeated, F.sort_array(F.transform("runs", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))))
    again = F.filter(
        "placed", lambda x, k: F.coalesce(x["h"] == F.get("placed", k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("placed", k + 1)["h"], F.lit(False))
    )
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["k"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, k: F.struct((k + WINDOW).alias("end"), (s["n"] + k + WINDOW - F.greatest(k, s["end"])).alias("n")),
        lambda s: s["n"],
    )
    return out.select(
        "doc_id",
        "lang",
        "source",
        F.size("w").cast("long").alias("n_words"),
        _without(F.col("text"), WHITE).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("text") - _without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _shares(counted: DataFrame) -> DataFrame:
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return counted.withColumns({
        "symbol_share": part("n_symbols", "word_chars"),
        "capital_share": part("n_capitals", "word_chars"),
        "repeated_line_share": part("n_dup_lines", "n_lines"),
        "repeated_word_share": part("n_repeat_words", "n_words"),
        "word_length": part("word_chars", "n_words"),
    })


def thresholds(shares: DataFrame) -> DataFrame:
    """The largest allowed value of each measure per language and source."""
    fine = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK]
    )
    fine = write_table(fine, "quantile-sketches")

    def limits(level: DataFrame, name: str) -> list[Column]:
        return [F.struct(*[_limit(F.col(m), slack).alias(m) for m, slack in SLACK.items()]).alias(name), F.col("n").alias(f"{name}_n")]

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in SLACK]]
    by_lang = fine.groupBy("lang").agg(*merged)
    by_lang = by_lang.select(F.col("lang").alias("_lang"), *limits(by_lang, "language"))
    corpus = fine.groupBy().agg(*merged)
    corpus = corpus.select(*limits(corpus, "corpus"))
    own = fine.select("lang", "source", *limits(fine, "own"))
    levels = own.join(by_lang, F.expr("lang <=> _lang")).join(F.broadcast(corpus))
    chosen = F.when(F.col("own_n") >= LEAST_DOCS, F.col("own")).when(F.col("language_n") >= LEAST_DOCS, F.col("language")).otherwise(F.col("corpus"))
    return levels.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), chosen.alias("_most"))


def _limit(sketch: Column, slack: float) -> Column:
    quartile = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
    return quartile(0.75) + F.greatest(REACH * (quartile(0.75) - quartile(0.25)), F.lit(slack))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge rows of (doc_id, text, lang, source) by fixed base rules and adaptive thresholds.

    ``base_failed`` marks texts with fewer than ten words, or with more than a
    fifth of their words in repeated runs; they are never ``kept`` and don't
    shape the thresholds.  A null language or source is a group like any other.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    counted = write_table(measures(docs).withColumn("base_failed", failed), "text-measures")
    shares = _shares(counted)
    limited = shares.join(thresholds(shares.where("not base_failed")), F.expr("lang <=> _lang and source <=> _source"), "left")
    within = F.lit(True)
    for m in SLACK:
        within &= F.col(m) <= F.col(f"_most.{m}")
    return limited.select(*counted.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
