"""Exact copies of documents, found in a stream.

Documents arrive as a stream of files.  For every distinct digest the stream
keeps, on disk and without expiry, how many documents had it, which of them
stays, and where its text lies.  A digest that was seen before is a hit, and
the texts behind all hits are compared in full, so documents are only ever
called equal if every byte is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import new_table_path
from mercata.sources.sinks import write_table

#: State lives on disk, and a store is closed once its batch is done: an open one holds 4 MB even if it is empty.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def folded(text: str = "text") -> Column:
    """The text with A-Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def watch_digests(
    spark: SparkSession, path: str, checkpoint: str, output: str, digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read new files below ``path`` and return the state of every digest so far.

    One row per digest: ``n``, ``keep_id`` (largest doc_id) and ``locator`` (the
    file that holds its text).  Each batch writes the digests that it changed to
    its own folder; a repeated batch adds the same rows again, which changes nothing.  Running it
    again with the same checkpoint reads only files that came since.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern may name a single file or a folder of files; a plain path must be a folder here.
    arrived = reader.parquet(f"{path[:-1]}[{path[-1]}]").select(
        digest(folded()).alias("digest"), F.struct("doc_id", F.col("_metadata.file_path").alias("file")).alias("at")
    )
    state = arrived.groupBy("digest").agg(F.count("*").alias("n"), F.max("at").alias("at"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(f"{output}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        query.foreachBatch(keep).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    newest = spark.read.schema("digest string, n long, at struct<doc_id:long,file:string>, batch int").parquet(output)
    newest = newest.groupBy("digest").agg(F.max_by(F.struct("n", "at"), "batch").alias("last"))
    return newest.select("digest", "last.n", F.col("last.at.doc_id").alias("keep_id"), F.col("last.at.file").alias("locator"))


def exact_copies(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    One row per row of the table at ``path``: ``doc_id``, ``keep_id`` (the
    largest id of the group, which stays), ``group_size``, ``kept`` and
    ``text_sha256``.  Null texts equal empty ones.  Of rows that repeat an id
    with an equal text, all are kept.
    """
    state = watch_digests(spark, path, new_table_path(spark, "digest-checkpoint"), new_table_path(spark, "digests"), digest)
    state = write_table(state, "digest-state")
    docs = spark.read.parquet(path).select("doc_id", folded().alias("text")).withColumn("digest", digest(F.col("text")))
    hits = docs.join(state.where("n > 1").select("digest"), "digest", "left_semi")
    # Grouping by the text itself compares whole texts.
    texts = hits.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    per_digest = texts.groupBy("digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    equal = write_table(per_digest, "compared-digests")
    single = state.where("n = 1").select("digest", "keep_id", "n").unionByName(equal.where("texts = 1").drop("texts"))
    found = docs.select("doc_id", "digest", sha256(F.col("text")).alias("text_sha256"))
    agreed = found.join(single, "digest")
    # Different texts under one digest are told apart by the texts themselves.
    clash = equal.where("texts > 1").select("digest")
    if not clash.isEmpty():
        apart = docs.join(clash, "digest", "left_semi").join(texts, ["digest", "text"])
        agreed = agreed.unionByName(apart.select("digest", "doc_id", sha256(F.col("text")).alias("text_sha256"), "keep_id", "n"))
    return agreed.select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark, f"{data_dir}/documents.parquet")
