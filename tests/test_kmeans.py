"""k-means runs that share their passes over the points."""

import uuid

import pytest

from mercata.operators.segments import kmeans_sweep


def test_many_restarts_take_no_more_passes_than_the_longest(spark):
    middles = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]
    rows = [(i, [middles[i % 3][0] + i % 5 * 0.1, middles[i % 3][1]]) for i in range(60)]
    points = spark.createDataFrame(rows, "id int, x array<double>").repartition(3)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "k-means")
    found = kmeans_sweep(points, [2, 3], restarts=30)
    labels = {r.id: r.segment_id for r in found[3][0].collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup(uuid.uuid4().hex, "others")
    assert len(jobs) < 60
    assert len(set(labels.values())) == 3 and all(labels[i] == labels[i % 3] for i in labels)
    assert found[3][1] == pytest.approx(60 * 0.02)
    assert found[2][1] > 100


def test_fewer_distinct_points_than_segments(spark):
    points = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [4.0])], "id int, x array<double>")
    labelled, cost = kmeans_sweep(points, [4], restarts=3)[4]
    labels = {r.id: r.segment_id for r in labelled.collect()}
    assert cost == 0 and labels[1] == labels[2] != labels[3]
