"""Operators on small hand-built tables with known answers, including ties,
nulls, boundaries and empty groups."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mercata.functions.ordering import average_rank_pct, exact_quantiles, ordered_positions, running_totals
from mercata.operators.backtest import RollingConfig, baseline_forecasts, date_folds, positioned, rolling_folds
from mercata.operators.customers import lifetime_value
from mercata.operators.decisions import campaign_priority, ops_signals, price_band, profit_curve
from mercata.operators.encoding import class_weights
from mercata.operators.metrics import binary_metrics, lift_gain_table, ranking_metrics, regression_metrics
from mercata.operators.profiling import data_dictionary
from mercata.operators.sampling import largest_remainder, negative_sampling, stratified_split
from mercata.operators.timeseries import interpolate_gaps, lag_features, next_step_features


def approx(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 20, 40])], "id int, v double")
    got = {r.id: r.r for r in average_rank_pct(df, "v", "r").collect()}
    assert [got[i] for i in range(4)] == [0.25, 0.625, 0.625, 1.0]


def test_exact_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 20, 40]], "v double")
    (q70,) = exact_quantiles(df, "v", [0.7])
    assert approx(q70, 22.0)
    (median,) = exact_quantiles(spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double"), "v", [0.5])
    assert approx(median, 2.5)


def test_running_totals_bucketed_path_matches_single_task(spark):
    # Force the bucketed path with a tiny threshold; the prefix sums must not change.
    df = spark.range(0, 5000).select((F.col("id") % 997).cast("double").alias("k"), F.col("id").alias("t"), F.lit(1).alias("n"))
    g = df.groupBy("k").agg(F.sum("n").alias("n"))
    a, _ = running_totals(g, ["k"], ["n"])
    b, _ = running_totals(g, ["k"], ["n"], single_task_rows=10, rows_per_bucket=50)
    ra = {r.k: r.n_through for r in a.collect()}
    rb = {r.k: r.n_through for r in b.collect()}
    assert ra == rb and max(ra.values()) == 5000


def test_ordered_positions_are_a_permutation(spark):
    # A third of the rows share one score: the hot value is split over salts.
    rows = [(i, 1.0 if i % 3 == 0 else float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, s double")
    ranked, n = ordered_positions(df, -F.col("s"), F.col("id"), "p")
    got = sorted(r.p for r in ranked.collect())
    assert n == 300 and got == list(range(1, 301))


def test_gap_interpolation_and_ends(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "s int, t int, v double")
    got = [r.y for r in interpolate_gaps(df, "s", "t", "v").orderBy("t").collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_lag_window_needs_full_window(spark):
    df = spark.createDataFrame([(1, i, float(i + 1)) for i in range(4)], "s int, t int, y double")
    out = lag_features(df, "s", "t", "y", lags=(1,), windows=(3,)).orderBy("t").collect()
    assert [r.roll_mean_3 for r in out[:3]] == [None, None, None]
    assert out[3].roll_mean_3 == 2.0 and approx(out[3].roll_std_3, 1.0) and out[3].roll_min_3 == 1.0 and out[3].roll_max_3 == 3.0


def test_next_step_short_history(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, base + dt.timedelta(hours=i), float(i + 1)) for i in range(3)], "s int, ts timestamp_ntz, y double")
    r = next_step_features(df, "s", "ts", "y", lags=(1, 24), windows=(3,)).first()
    assert approx(r.roll_std_3, 0.816497) and r.lag_24 == 3.0 and r.ts == base + dt.timedelta(hours=3)


def test_lift_bins_for_13_rows(spark):
    df = spark.createDataFrame([(i, float(13 - i), i % 2) for i in range(13)], "id int, score double, label int")
    sizes = [r.rows for r in lift_gain_table(df, key="id").orderBy("decile").collect()]
    assert sizes == [2, 1, 1, 1, 2, 1, 1, 1, 1, 2]


def test_binary_metrics_worked_example(spark):
    df = spark.createDataFrame([(0, 0.9, 1), (1, 0.8, 0), (2, 0.7, 1), (3, 0.1, 0)], "id int, score double, label int")
    m = binary_metrics(df)
    assert approx(m["roc_auc"], 0.75) and approx(m["average_precision"], 0.833333) and approx(m["brier"], 0.1875)


def test_profit_curve_at_075(spark):
    df = spark.createDataFrame([(0, 0.9, 1), (1, 0.8, 0), (2, 0.7, 1), (3, 0.1, 0)], "id int, score double, label int")
    row = [r for r in profit_curve(df).collect() if r.threshold == 0.75][0]
    assert (row.targeted, row.tp, row.fp, row.expected_profit) == (2, 1, 1, 0.0)


def test_campaign_tiers(spark):
    ten = spark.createDataFrame([(i, float(i)) for i in range(10)], "id int, score double")
    counts = {r.tier: r["count"] for r in campaign_priority(ten).groupBy("tier").count().collect()}
    assert counts == {"target": 2, "hold": 3, "low_priority": 5}
    three = spark.createDataFrame([(i, float(i)) for i in range(3)], "id int, score double")
    counts = {r.tier: r["count"] for r in campaign_priority(three).groupBy("tier").count().collect()}
    assert counts == {"target": 1, "low_priority": 2}


def test_forecast_metrics_worked_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 20.0), (20.0, 20.0)], "y_true double, y_pred double")
    r = regression_metrics(df).first()
    assert approx(r.smape, 22.222222) and approx(r.mae, 3.333333) and approx(r.rmse, 5.773503) and approx(r.bias, 33.333333)


def test_map_at_k_with_repeated_items(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, 3.0), ("a", 2, 0, 2.0), ("a", 3, 1, 1.0), ("b", 7, 1, 2.0), ("b", 7, 0, 1.0)],
        "g string, item int, label int, score double",
    )
    r = ranking_metrics(df.where(F.col("g") == "a"), "g", "item", "label", "score").first()
    assert approx(r.map_at_5, 0.833333)
    r = ranking_metrics(df.where(F.col("g") == "b"), "g", "item", "label", "score").first()
    assert approx(r.map_at_5, 2.0)


def test_seasonal_naive_repeats_last_season(spark):
    pts = spark.createDataFrame([(1, i, float(i + 1)) for i in range(5)], "s int, ts int, y double")
    pts = positioned(pts, "s", "ts")
    folds = spark.createDataFrame([(1, 0, 5)], "s int, fold int, origin long")
    # Positions beyond the series have no actuals; check the forecast values by joining
    # only the existing points, so extend the series with placeholders.
    ext = positioned(spark.createDataFrame([(1, i, float(i + 1)) for i in range(9)], "s int, ts int, y double"), "s", "ts")
    got = baseline_forecasts(ext, folds, "s", "ts", "y", horizon=4, season=3)
    seas = [r.y_pred for r in got.where(F.col("model_name") == "seasonal_naive").orderBy("horizon_step").collect()]
    assert seas == [3.0, 4.0, 5.0, 3.0]
    assert pts.count() == 5


def test_rolling_fold_rule_and_date_folds(spark):
    lengths = spark.createDataFrame([(1, 10 + 336)], "s int, n_total long")
    cfg = RollingConfig(holdout=336, min_points=0, min_initial=4, initial_share=0.0, horizon=2, step=2, tail_guard=0)
    origins = [r.origin for r in rolling_folds(lengths, "s", cfg).orderBy("fold").collect()]
    assert origins == [4, 6, 8]
    dates = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(10)], "Date date")
    folds = date_folds(dates, "Date", 4, 2, 2).orderBy("fold").collect()
    assert [(f.train_end.day, f.valid_end.day) for f in folds] == [(5, 7), (7, 9)]


def test_negative_sampling_counts(spark):
    rows = []
    for g, (p, m) in enumerate([(1, 9), (0, 9), (2, 4)]):
        rows += [(g, f"{g}-p{i}", 1) for i in range(p)] + [(g, f"{g}-n{i}", 0) for i in range(m)]
    df = spark.createDataFrame(rows, "g int, k string, label int")
    kept = negative_sampling(df, "g", "label", key="k").where(F.col("label") == 0).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in kept} == {0: 5, 1: 3, 2: 4}


def test_stratified_split_quota(spark):
    assert sum(largest_remainder({0: 87, 1: 13}, 0.2).values()) == 20
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(101)], "id int, label int")
    out = stratified_split(df, "label", 0.2, key=["id"])
    assert out.where(F.col("split") == "holdout").count() == math.ceil(0.2 * 101)


def test_single_customer_ltv(spark):
    df = spark.createDataFrame(
        [("1", 1, 1200.0, 100.0, 3, 4, 10.0)],
        "CustomerID string, frequency_orders long, monetary_value double, avg_order_value double, "
        "distinct_products long, active_months long, recency_days double",
    ).withColumn("inactivity_ratio", F.lit(1.0))
    r = lifetime_value(df).first()
    assert approx(r.ltv_proxy, 749.7)


def test_price_band_floor(spark):
    df = spark.createDataFrame([(1, 5.0)], "id int, p double")
    r = price_band(df, "p", 10.0).first()
    assert (r.low, r.high) == (0.0, 13.0)


def test_ops_signals_example(spark):
    d0 = dt.date(2025, 8, 1)
    df = spark.createDataFrame([(1, d0 + dt.timedelta(days=i), p) for i, p in enumerate([100.0, 100.0, 200.0])], "Store int, Date date, prediction double")
    out = ops_signals(df).orderBy("Date").collect()
    assert [r.staffing_proxy for r in out] == [6, 6, 12]
    assert [r.stock_action for r in out] == ["normal", "normal", "increase_stock"]
    assert [r.demand_spike_alert for r in out] == [False, False, True]


@pytest.mark.parametrize("n", [1, 2])
def test_lift_handles_tiny_inputs(spark, n):
    df = spark.createDataFrame([(i, float(i), 1) for i in range(n)], "id int, score double, label int")
    assert sum(r.rows for r in lift_gain_table(df, key="id").collect()) == n


def test_sliced_top_k_matches_brute_force_with_a_hot_group(spark):
    import pandas as pd

    from mercata.functions.ordering import top_k_per_group

    # One group holds most rows; k differs per group; scores tie often.
    rows = [(0 if i < 20_000 else 1 + i % 40, i, float(i % 97)) for i in range(24_000)]
    df = spark.createDataFrame(rows, "g int, id int, s double").withColumn("k", F.when(F.col("g") == 0, 250).otherwise(3))
    got = top_k_per_group(
        df, ["g"], [F.col("s").desc(), F.col("id").asc()], F.col("k"), slice_by=[F.col("id")], slices=16
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "id", "s"])
    pdf["k"] = pdf["g"].map(lambda g: 250 if g == 0 else 3)
    pdf = pdf.sort_values(["g", "s", "id"], ascending=[True, False, True])
    pdf["_rank"] = pdf.groupby("g").cumcount() + 1
    expected = pdf[pdf["_rank"] <= pdf["k"]]
    assert sorted(zip(got["g"], got["id"], got["_rank"])) == sorted(zip(expected["g"], expected["id"], expected["_rank"]))


def test_previous_in_order_across_slices(spark):
    import pandas as pd

    from mercata.functions.ordering import previous_in_order

    # Key 0 holds most rows, so it spans many slices.
    rows = [(0 if i % 10 else 1 + i % 7, i * 3) for i in range(6_000)]
    df = spark.createDataFrame(rows, "k int, t long")
    got = previous_in_order(df, "k", "t", F.floor(F.col("t") / 1000), "prev").toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t"]).sort_values(["k", "t"])
    pdf["prev"] = pdf.groupby("k")["t"].shift(1)
    merged = got.merge(pdf, on=["k", "t"], suffixes=("", "_expected"))
    assert len(merged) == len(pdf) == len(got)
    assert merged["prev"].isna().equals(merged["prev_expected"].isna())
    both = merged.dropna(subset=["prev"])
    assert (both["prev"] == both["prev_expected"]).all()


def test_long_gappy_series_is_filled(spark):
    from mercata.operators.timeseries import interpolate_gaps

    # A value every 1,000th hour of 100,000, rising by one an hour.
    hours = spark.range(100_000).select(F.lit(1).alias("s"), "id", F.when(F.col("id") % 1000 == 500, F.col("id").cast("double")).alias("raw"))
    got = interpolate_gaps(hours, "s", "id", "raw").agg(
        F.max(F.abs(F.col("y") - F.greatest(F.least("id", F.lit(99_500)), F.lit(500)))).alias("off"), F.count_if("was_missing").alias("n")
    )
    assert tuple(got.first()) == (0.0, 99_900)


def test_rounded_shares_stay_next_to_their_expected_values():
    import random

    from mercata.operators.sampling import rounded_shares

    rng = random.Random(1)
    for _ in range(300):
        counts = {c: rng.randint(0, 20) for c in range(rng.randint(1, 4))}
        n = sum(counts.values())
        test = -(-n // 5)
        valid = -(-(n - test) // 4)
        totals = [test, valid, n - test - valid]
        splits = rounded_shares(counts, totals)
        assert [sum(s.values()) for s in splits] == totals
        for c, k in counts.items():
            assert sum(s[c] for s in splits) == k
            assert all(abs(s[c] - k * t / max(n, 1)) < 1 for s, t in zip(splits, totals))


def test_data_dictionary_groups_each_column_alone(spark):
    rows = spark.createDataFrame([("b", 1.0), ("a", None), ("b", 2.0), (None, 2.0)], "name string, size double")
    # Expand would hand on whole rows once for every column.
    assert "Expand" not in data_dictionary(rows)._jdf.queryExecution().toString()
    got = [tuple(r) for r in data_dictionary(rows.coalesce(1)).collect()]
    assert got == [("name", "string", 3, 0.25, 2, "b"), ("size", "double", 3, 0.25, 2, "1.0")]


def test_class_weights_compute_the_training_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def label(n: int) -> int:
        computed.add(1)
        return int(n < 3)

    rows = spark.range(12).select(F.udf(label, "int")("id").alias("label"))
    got = {r.label: (r.rows, r.weight) for r in class_weights(rows, "label").collect()}
    assert got == {1: (3, 2.0), 0: (9, 12 / 18)} and computed.value == 12
    assert class_weights(rows.limit(0), "label").isEmpty()
