"""Toxicity and quality models on texts made up for the tests and on held-out labels."""

import os

import pytest
from pyspark.sql import functions as F

from mercata.llm.labels import held_out, labelled_sample
from mercata.llm.neighbour_quality import NeighbourVote, document_quality
from mercata.llm.toxicity import ToxicityModel, toxic_documents

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def hits(spark, scored, label):
    labels = spark.read.parquet(f"{DATA}/labels.parquet").where(F.col(label).isNotNull())
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    right = lambda value: [r.predicted == value for r in rows if r[label] == value]
    return sum(right(1)) / len(right(1)), sum(right(0)) / len(right(0))


def test_toxic_texts_are_found(spark):
    found, clean = hits(spark, toxic_documents(spark, DATA), "toxic")
    assert found >= 0.8 and clean >= 0.99


def test_good_texts_are_found(spark):
    found, bad = hits(spark, document_quality(spark, DATA), "quality")
    assert found >= 0.95 and bad >= 0.9


def test_rare_toxic_words_get_a_weight(spark):
    # Made up: one toxic row in each shard holds the word, among many clean rows.
    spread = spark.range(200).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(4)))
    toxic = {r.id for r in spread.groupBy("shard").agg(F.min("id").alias("id")).collect()}
    rows = [(k, f"plain words number {k}" + " vile" * (k in toxic), int(k in toxic)) for k in range(200)]
    model = ToxicityModel().fit(spark.createDataFrame(rows, "id long, text string, label int"))
    scores = model.score(spark.createDataFrame([(0, "vile"), (1, "plain")], "doc_id long, text string")).collect()
    assert len(toxic) == 4 and scores[0].score > 2 * scores[1].score


@pytest.mark.parametrize("model", [ToxicityModel, NeighbourVote])
def test_odd_texts_get_a_score(spark, model):
    texts = [None, "", "word", "x" * 100_000, "bad words here", "bad words here"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(6)] + [(4, None), (4, 1)], "doc_id long, toxic int")
    for fitted in (model().fit(labelled_sample(docs, labels, "toxic", 100)), model().fit(labelled_sample(docs, labels.limit(0), "toxic", 100))):
        rows = fitted.score(docs).collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == rows[1].score and rows[4].score == rows[5].score
        assert fitted.score(docs.limit(0)).count() == 0


def test_sample_leaves_out_the_held_out_fold(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    sample = labelled_sample(docs, labels, "toxic", 100)
    assert 50 <= sample.count() <= 150
    assert sample.where(held_out("id")).count() == 0
