"""Clean a document corpus and encode it for training.

Each stage takes (spark, docs, data_dir) and returns a table that is stored
and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.labels import labelled_sample
from mercata.llm.mixing import mix_documents
from mercata.llm.near_duplicates import near_duplicates
from mercata.llm.piece_dropout import encode_pieces
from mercata.llm.repeated_lines import drop_repeated_lines
from mercata.llm.toxicity import TOXIC_FROM, ToxicityModel
from mercata.sources.sinks import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    source = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = ToxicityModel().fit(labelled_sample(source, labels, "toxic", max_rows=8192))
    return model.score(docs, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that earlier lines repeat."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.expr("doc_id <=> _kept"), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources to meet the target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with merge dropout."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents in ``data_dir`` and return the last one's table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
