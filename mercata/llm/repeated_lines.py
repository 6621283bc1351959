"""Lines that recur in a corpus, exactly or with a few words changed.

Lines are compared after trimming and lower-casing.  An edit inserts, deletes or
replaces a word, and longer lines may differ by more edits.  Two lines within
``edits`` edits of each other must agree on one of ``edits + 1`` segments of the
shorter one, because each edit touches one segment at most.  So every line is
listed under its own segments, and longer or equal lines look up the runs of
words that could match them, given both lengths.  What meets under a segment is confirmed
with a banded edit distance, in which a character stands for each word.  A crowded segment is
compared in blocks of lines, and only confirmed links leave a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.components import components
from mercata.sources.sinks import write_table

#: Lines under one segment that are compared with a probing line at a time.
BLOCK_LINES = 256
#: Lines that occur at least once for every so many documents are joined by broadcast.
MOST_FREQUENT = 1000
#: Words from which lines may differ by one edit, by two, and so on; shorter lines must be equal.
EDITS_FROM = (8, 64)
#: Similarity by runs of so many words from which a document is left to document-level de-duplication.
COPY_FROM, RUN_WORDS = 0.8, 5


def _raw_lines(docs: DataFrame) -> DataFrame:
    """Every line as it stands: place (doc_id, line_no from 0) and line."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.select(F.struct("doc_id", "line_no").alias("place"), "line")


def _comparable(raw: DataFrame) -> DataFrame:
    """Lines with a visible character, trimmed and in lower case."""
    visible = raw.withColumn("line", F.trim("line", F.lit(" \t\r"))).where("line != ''")
    return visible.withColumn("line", F.lower("line"))


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: place (doc_id, line_no from 0), line, and two hashes of it."""
    return _comparable(_raw_lines(docs)).withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})


def _words() -> Column:
    return F.split("line", " ")


def _runs(edits: int, edits_from: tuple[int, ...], listed: bool) -> list[Column]:
    """Runs of words that can match a segment of a line that may differ by so many ``edits``.

    They are the segments of the line itself (``listed``), or those that it looks up in lines of its size or shorter.
    """
    least, below = edits_from[edits - 1], [*edits_from, 2**31 - 1][edits]
    return [
        F.struct(*[F.lit(v).alias(name) for name, v in {"least": least, "below": below, "parts": edits + 1, "longer": longer, "k": k, "shift": shift}.items()])
        for longer in range(edits + 1)
        for k in range(edits + 1)
        for shift in range(max(-k, longer - (edits - k)), min(k, longer + edits - k) + 1)
        if (longer == shift == 0) == listed
    ]


def _segment_keys(edits_from: tuple[int, ...]) -> dict[str, Column]:
    """Keys of a ``line`` of ``size`` words: those under which it is ``listed``, and those that it only looks up.

    A key holds the listed line's number of words, the segment's number and its
    words.  A run of words may be shifted against the segment by no more than the edits
    before it, and by no more than those after it allow.  Keys that don't fit
    the line are null.
    """
    size = F.col("size")

    def run_of(start: Column, end: Column) -> Column:
        """These words of the line as one text, found from the nearer end without splitting the line."""
        before = F.when(end == size, F.col("line")).otherwise(F.call_function("substring_index", "line", F.lit(" "), end))
        return F.when(start == 0, before).otherwise(F.call_function("substring_index", before, F.lit(" "), start - end))

    def key(run: Column) -> Column:
        other = size - run["longer"]
        start, end = [F.call_function("div", other * k, run["parts"]).cast("int") + run["shift"] for k in (run["k"], run["k"] + 1)]
        fits = (other >= run["least"]) & (other < run["below"]) & (start >= 0) & (end <= size)
        return F.when(fits, F.xxhash64(other, run["k"], run_of(start, end)))

    def keys(listed: bool) -> Column:
        # The runs are data, not one expression each: so much generated code would never be compiled.
        found, runs = F.when(size < edits_from[0], F.array().cast("array<bigint>")), []
        for edits, below in enumerate([*edits_from[1:], 2**31 - 1], 1):
            # A shorter line needs none of the keys that more edits take.
            runs += _runs(edits, edits_from, listed)
            found = found.when(size < below, F.transform(F.array(*runs), key))
        return found

    return {"listed": keys(True), "looked_up": keys(False)}


def _symbols(seed: int) -> Column:
    """The ``words`` of a line as one character each, by a hash to those of 16 bits that stand alone."""
    code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), word), F.lit(0xD800))), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform("words", code), "")), "UTF-16BE")


def _likely_places(lines: DataFrame, met: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose place is in ``met``, and a few others.

    A place sets one of 64 bits in one of many words, which are broadcast: about four bytes for each row of ``met``.
    """
    n_slots = met.count() // 2 + 1
    hashed = F.xxhash64("place")
    slot, bit = F.pmod(hashed, F.lit(n_slots)).alias("slot"), F.shiftrightunsigned(hashed, 58).cast("int").alias("bit")
    bits = met.select(slot, bit).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return lines.select("*", slot, bit).join(F.broadcast(bits), "slot").where(F.getbit("bits", F.col("bit")) == 1).select(*lines.columns)


def line_links(docs: DataFrame, distinct: DataFrame, edits_from: tuple[int, ...]) -> DataFrame:
    """Count each line's near ones, within the edits that the shorter one allows, and link what belongs together.

    Returns rows (place, n, near); lines are named by their places of first occurrence.  A line's ``n`` add up to its
    number of near lines.  ``near`` stands for them all, but names only their leads: the lead of a line is the first
    one in its block that is near it.  Lines that are near each other mostly share a lead, so a block never hands on all its pairs.
    Words are compared by two hashes at once, so that unequal ones don't pass for equal.
    """
    # In a line that repeats a word, several runs have the same key; it counts once.
    once = F.concat("listed", F.array_except("looked_up", "listed"))
    entries = distinct.select("place", F.size("listed").alias("n"), F.posexplode(once).alias("at", "key"))
    entries = entries.where("key is not null").select("place", "key", (F.col("at") < F.col("n")).alias("listed")).repartition("key")
    # Places are counted, not rows, so that both uses of the entries need the same columns and share one shuffle.
    busy = entries.groupBy("key").agg(F.count("place").alias("n"), F.max("listed").alias("any")).where("n > 1 and any")
    met = write_table(entries.join(busy.select("key", F.ceil(F.col("n") / BLOCK_LINES).alias("n_blocks")).hint("shuffle_hash"), "key"), "met-lines")
    # Most lines meet no other, and their texts need not move.
    texts = _likely_places(_raw_lines(docs), met).dropDuplicates(["place"])
    texts = _comparable(texts).withColumn("words", _words()).withColumn("size", F.size("words")).withColumns(_segment_keys(edits_from))
    keys = F.concat("listed", "looked_up")
    texts = texts.select("place", F.struct("place", "size", _symbols(0).alias("one"), _symbols(1).alias("two"), F.col("listed").alias("own"), keys.alias("keys")).alias("text"))
    members = met.join(texts, "place").withColumn("block", F.pmod(F.xxhash64("place"), F.col("n_blocks")))

    def close(x: Column, y: Column) -> Column:
        shorter = F.least(x["size"], y["size"])
        allowed = sum((F.when(shorter >= least, 1).otherwise(0) for least in edits_from), F.lit(0))
        # A distance above the limit is -1.
        one, two = [F.call_function("levenshtein", x[name], y[name], allowed) >= 0 for name in ("one", "two")]
        return (x["place"] != y["place"]) & one & two

    def counts(x: Column, y: Column) -> Column:
        """Lines that meet under several keys count under one of them."""
        return close(x, y) & (F.array_min(F.array_intersect(x["own"], y["keys"])) == F.col("key"))

    def lead(x: Column) -> Column:
        # Once a line is found, the rest are not compared.
        return F.aggregate("texts", x["place"], lambda found, y: F.when((found == x["place"]) & (y["place"] < x["place"]) & close(x, y), y["place"]).otherwise(found))

    blocks = members.groupBy("key", "block").agg(F.array_sort(F.collect_list(F.when(F.col("listed"), F.col("text")))).alias("texts"), F.collect_list("text").alias("probing"))
    blocks = write_table(blocks.select("key", F.transform("texts", lambda x: x.withField("lead", lead(x))).alias("texts"), "probing"), "line-blocks")
    both = blocks.where(F.size("texts") > 0).select("key", "texts").join(blocks.select("key", "probing"), "key")

    def row(place: Column, leads: Column, n: Column) -> Column:
        return F.struct(place.alias("place"), leads.alias("leads"), n.alias("n"))

    found = F.transform("probing", lambda y: row(y["place"], F.transform(F.filter("texts", lambda x: counts(x, y)), lambda x: x["lead"]), F.lit(0)))
    # A longer line looks up shorter ones, so those are told how many have found them.
    told = F.transform("texts", lambda x: row(x["place"], F.slice(F.array(x["place"]), 1, 0), F.size(F.filter("probing", lambda y: (y["size"] > x["size"]) & counts(x, y)))))
    rows = both.select(F.explode(F.concat(found, told)).alias("line"))
    return rows.select("line.place", (F.size("line.leads") + F.col("line.n")).alias("n"), F.array_distinct("line.leads").alias("near")).where("n > 0")


def line_classes(docs: DataFrame, edits_from: tuple[int, ...] = EDITS_FROM) -> DataFrame:
    """Classes of equal and nearly equal lines, one row per distinct line.

    ``h1`` and ``h2`` identify the line, ``place`` is its first occurrence by
    (doc_id, line_no), ``copies`` its number of occurrences, ``links`` the
    number of other lines within the edits that their length allows, and
    ``class`` the first place of any line that links lead to.  Null texts and blank lines have no rows.
    """
    lines = lines_of(docs)
    keyed = lines.withColumn("size", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1).withColumns(_segment_keys(edits_from))
    distinct = write_table(
        keyed.groupBy("h1", "h2").agg(F.min("place").alias("place"), F.count("*").alias("copies"), *[F.first(k).alias(k) for k in ("listed", "looked_up")]),
        "distinct-lines",
    )
    near = F.array_sort(F.array_distinct(F.flatten(F.collect_list("near"))))
    found = write_table(line_links(docs, distinct, edits_from).groupBy("place").agg(F.sum("n").alias("links"), near.alias("near")), "line-links")
    # A line is linked with the first of its leads, and that one with the others: the lines of a large group share these links.
    link = F.transform("near", lambda x, k: F.struct(F.when(k == 0, F.col("place")).otherwise(F.get("near", F.lit(0))).alias("a"), x.alias("b")))
    links = found.select(F.explode(link).alias("link")).select("link.a", "link.b")
    classes = components(links).withColumnRenamed("id", "place").join(found.select("place", "links"), "place")
    return distinct.drop("listed", "looked_up").join(classes, "place", "left").select(
        "h1", "h2", "place", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "place").alias("class")
    )


def classed_lines(docs: DataFrame, edits_from: tuple[int, ...] = EDITS_FROM) -> DataFrame:
    """Every line with a visible character in its class: the rows of ``lines_of`` with copies, links and class.

    ``leads`` says whether the line equals the first line of its class.  Lines that hold a share of all documents each are few, so they are
    broadcast, and their occurrences are spread over the join of the others.
    """
    lines, classes = lines_of(docs), line_classes(docs, edits_from).withColumn("leads", F.col("class") == F.col("place")).drop("place")
    frequent = F.col("copies") * MOST_FREQUENT >= docs.count()
    found = F.struct("copies", "links", "class", "leads")
    hot = F.broadcast(classes.where(frequent).select("h1", "h2", found.alias("hot")))
    rest = classes.where(~frequent).select(F.col("h1").alias("key"), "h2", found.alias("rest"))
    keyed = lines.join(hot, ["h1", "h2"], "left").withColumn("key", F.when(F.col("hot").isNull(), F.col("h1")).otherwise(F.xxhash64("place")))
    return keyed.join(rest, ["key", "h2"], "left").select(*lines.columns, F.coalesce("hot", "rest").alias("found")).select(*lines.columns, "found.*")


def _shared_runs(order: Column, others: Column) -> Column:
    """Number of unbroken runs in ``order``, pairs of line numbers (here, there) of lines that two documents share.

    Blank lines may lie within a run, so lines in the same order have no more
    runs than the ``others``, which only one of the documents has, can part.
    """

    def here(x: Column, k: Column) -> Column:
        return x["here"] - F.get(order, k - 1)["here"]

    def there(x: Column, k: Column) -> Column:
        return x["there"] - F.get(order, k - 1)["there"]

    gaps = F.size(F.filter(order, lambda x, k: (k > 0) & ((here(x, k) != 1) | (there(x, k) != 1))))
    return 1 + F.when(F.exists(F.transform(order, there), lambda d: d < 0), gaps).otherwise(F.least(gaps, others))


def _line_drops(docs: DataFrame, edits_from: tuple[int, ...]) -> DataFrame:
    """Numbers of the lines to take out of each document: (doc_id, _gone).

    For each document, the earlier one with which it shares most words is the
    only one that it can be a copy of.  Its similarity is bounded from below by
    runs of ``RUN_WORDS`` words, for which each unbroken run of shared lines
    loses a few words at its end.
    """
    words = F.length("line") - F.length(F.translate("line", " ", "")) + 1
    own = (
        classed_lines(docs, edits_from)
        .select("place.doc_id", "place.line_no", "class", "leads", words.alias("words"))
        .groupBy("doc_id", "class")
        .agg(F.min(F.struct("line_no", "leads", "words")).alias("first"), F.collect_set("line_no").alias("all"))
    )
    foreign, same = F.col("source") != F.col("doc_id"), F.col("first.leads")
    shares = own.groupBy("doc_id", F.col("class.doc_id").alias("source")).agg(
        F.flatten(F.collect_list(F.array_remove("all", F.col("first.line_no")))).alias("again"),
        F.collect_list("first.line_no").alias("firsts"),
        F.sum("first.words").alias("words"),
        F.sum(F.when(same, F.col("first.words")).otherwise(0)).alias("same"),
        F.array_sort(
            F.collect_list(
                F.when(same & (F.col("class.doc_id") != F.col("doc_id")), F.struct(F.col("first.line_no").alias("here"), F.col("class.line_no").alias("there")))
            )
        ).alias("order"),
    )
    per_doc = shares.groupBy("doc_id").agg(
        F.flatten(F.collect_list("again")).alias("again"),
        F.collect_list(F.when(foreign, F.struct("source", "firsts"))).alias("foreign"),
        F.max_by(F.struct("source", "words", "same", "order", F.size("firsts").alias("n")), F.when(foreign, F.col("same"))).alias("near"),
        F.coalesce(F.max(F.when(~foreign, F.col("words"))), F.lit(0)).alias("words"),
        F.coalesce(F.max(F.when(~foreign, F.size("firsts"))), F.lit(0)).alias("n"),
    )
    likely = F.coalesce(F.col("near.same") >= COPY_FROM * (F.col("near.words") + F.col("words")), F.lit(False))
    per_doc = write_table(per_doc.withColumn("likely", likely), "line-drops")
    # A source that may be a copy itself keeps other lines than its own, so it is none to compare with.
    sources = per_doc.where("not likely").select(F.col("doc_id").alias("source"), F.col("words").alias("_words"), F.col("n").alias("_n"))
    pairs = per_doc.where("likely").select("doc_id", "near", "words", "n", F.col("near.source").alias("source")).join(sources, "source")
    others = F.col("n") + F.col("near.n") + F.col("_n") - 2 * F.size("near.order")
    runs = _shared_runs(F.col("near.order"), others)
    shared = F.col("near.same") - (RUN_WORDS - 1) * runs
    either = F.col("words") + F.col("near.words") + F.col("_words") - 2 * (RUN_WORDS - 1) - shared
    copies = pairs.where(((others == 0) & (runs == 1)) | ((shared > 0) & (shared >= COPY_FROM * either))).select("doc_id", F.col("source").alias("_copied"))
    gone = F.filter("foreign", lambda x: F.col("_copied").isNull() | (x["source"] != F.col("_copied")))
    return per_doc.join(copies, "doc_id", "left").select(
        "doc_id", F.concat("again", F.flatten(F.transform(gone, lambda x: x["firsts"]))).alias("_gone")
    )


def drop_repeated_lines(docs: DataFrame, edits_from: tuple[int, ...] = EDITS_FROM) -> DataFrame:
    """Take lines out of ``docs`` (doc_id, text, ...) that an earlier line already says.

    Only the first line of a class stays, however much of a document goes.  The
    exception is a near duplicate of one earlier document: it keeps the lines
    that the other one keeps, so that document-level de-duplication finds the
    two alike and drops it as a whole.  No row is dropped; rows without a
    repeated line come back unchanged.  ``n_chars`` follows the text.  Ids must be
    unique: rows that share one lose the lines of each other.
    """
    drops = _line_drops(docs, edits_from)
    joined = docs.join(drops.where(F.size("_gone") > 0), "doc_id", "left")
    rest = F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("_gone", k))
    out = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(size))
    return out.select(*docs.columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of equal and nearly equal lines over all documents.

    One row per occurrence of a line, so that every document that holds a line
    of a class is named with it: the line's place, its copies, its number of
    links, the place of its class, and whether it is the line of its class that stays.
    """
    return classed_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "place.doc_id",
        "place.line_no",
        "copies",
        "links",
        F.col("class.doc_id").alias("class_doc_id"),
        F.col("class.line_no").alias("class_line_no"),
        (F.col("class") == F.col("place")).alias("kept"),
    )
