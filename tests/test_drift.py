"""Weekly customer drift against plain computations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercata.operators.customers import customer_features, default_snapshot
from mercata.operators.monitoring import deviation_from_earlier, psi_by_period, share_change
from mercata.operators.segments import SEGMENT_FEATURES
from mercata.plans.drift import retention_drift_monitor
from mercata.plans.retention import cleaned_lines
from table_helpers import data_dir


def plain_psi(before, now):
    before, now = (np.asarray(v, dtype=float)[~pd.isna(v)] for v in (before, now))
    edges = np.unique(np.percentile(before, range(0, 101, 10)))
    inner = edges[1:-1]
    bins = max(len(edges) - 1, 1)
    t, h = (np.bincount([(x - 1e-9 > inner).sum() for x in v], minlength=bins) / len(v) for v in (before, now))
    t, h = np.maximum(t, 1e-6), np.maximum(h, 1e-6)
    return float(((h - t) * np.log(h / t)).sum())


def test_stability_index_of_odd_features(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"week": np.repeat([1, 2, 3], 200), "even": rng.normal(size=600), "flat": 4.0, "tied": rng.integers(0, 4, 600) * 1.0})
    rows.loc[rows.week == 3, "even"] += 2
    rows.loc[rows.index % 7 == 0, "even"] = None
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(), "week int, even double, flat double, tied double")
    got = {(r.week, r.item): r.value for r in psi_by_period(df, "week", F.lit(1), ["even", "flat", "tied"]).collect()}
    for (week, item), value in got.items():
        assert value == pytest.approx(plain_psi(rows[item][rows.week == 1], rows[item][rows.week == week]), abs=1e-12)
    assert len(got) == 9 and got[3, "flat"] == 0 and got[3, "even"] > 1


def test_share_change_counts_absent_categories(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "a"), (2, "c"), (2, "c"), (2, "c")]
    df = spark.createDataFrame(rows, "week int, country string")
    got = share_change(df, "week", F.lit(1), F.array(F.lit(2), F.lit(3)), "country").collect()
    assert {r.week: r.value for r in got} == {2: pytest.approx(0.75), 3: pytest.approx(0.5)}


def test_deviation_needs_two_differing_weeks(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0), (4, 3.0)], "week int, level double")
    got = {r.week: r.value for r in deviation_from_earlier(df, "week", "level").collect()}
    assert [got[w] for w in (1, 2, 3)] == [None] * 3
    assert got[4] == pytest.approx(abs(3 - 3) / np.std([2, 2, 5], ddof=1))


def test_drift_report(spark):
    got = retention_drift_monitor(spark, data_dir("odd")).toPandas().set_index(["observation_end", "item"])
    cleaned = cleaned_lines(spark, data_dir("odd"))
    first = default_snapshot(cleaned)
    moments = [first + dt.timedelta(days=7 * k) for k in range(13)]
    assert set(got.index.get_level_values(0)) == set(moments[1:]) and len(got) == 12 * 12
    weeks = [customer_features(cleaned, m).toPandas() for m in moments[:4]]
    scores = [(w.inactivity_ratio / (1 + w.inactivity_ratio)).mean() for w in weeks]
    shares = [w.primary_country.value_counts(normalize=True) for w in weeks]
    for feature in SEGMENT_FEATURES:
        assert got.value[moments[3], feature] == pytest.approx(plain_psi(weeks[0][feature], weeks[3][feature]), abs=1e-9)
    assert got.value[moments[3], "score"] == pytest.approx(abs(scores[3] - np.mean(scores[:3])) / np.std(scores[:3], ddof=1))
    assert got.value[moments[3], "segment_mix"] == pytest.approx(shares[3].sub(shares[0], fill_value=0).abs().max())
    assert (got.alert == (got.value > got.threshold)).all()
