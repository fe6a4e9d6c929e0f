"""Basket pairs against brute force, k-means assignments and forecasts."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd

from stratum.operators.baskets import frequent_pairs
from stratum.operators.clustering import kmeans_segments
from stratum.operators.forecast import fit_forecast, forecast_by_group
from stratum.plans import mining


def test_frequent_pairs_match_brute_force(spark):
    rng = np.random.default_rng(5)
    baskets = []
    for i in range(400):
        size = int(rng.integers(1, 7))
        items = sorted({f"P{int(x)}" for x in rng.zipf(1.6, size) if x < 40})
        if i % 50 == 0:
            items = [f"P{j}" for j in range(30)]  # a large basket, frequent as a whole
        baskets.append((f"O{i}", items))
    df = spark.createDataFrame([(order, item) for order, items in baskets for item in items + items[:1]], "order string, item string")
    min_count = 4
    got = {(r.item_a, r.item_b): (r.baskets, r.baskets_a)
           for r in frequent_pairs(df, "order", "item", min_count).collect()}
    pairs, singles = {}, {}
    for _, items in baskets:
        for a in items:
            singles[a] = singles.get(a, 0) + 1
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    expect = {k: (v, singles[k[0]]) for k, v in pairs.items() if v >= min_count}
    assert got == expect


def test_kmeans_assigns_nearest_segment(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(c, 0.3, size=(60, 2)) for c in ((0, 0), (5, 5), (0, 6))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")
    out = kmeans_segments(df, ["x", "y"], k=3, seed=3).collect()
    segments = {}
    for r in out:
        segments.setdefault(r.segment, []).append(r.id // 60)
    # every generated blob falls into exactly one segment
    assert sorted(len(set(v)) for v in segments.values()) == [1, 1, 1]
    assert all(r.distance >= 0 for r in out)


def test_forecast_recovers_trend_and_season():
    months = pd.date_range("2019-01-01", periods=48, freq="MS")
    season = np.array([5, -3, 2, 0, 1, -4, 6, 2, -1, -2, 3, -9], dtype=float)
    values = 100 + 2.5 * np.arange(48) + np.tile(season, 4)
    future, preds, method = fit_forecast(pd.Series(months), pd.Series(values), 3)
    assert method == "trend_seasonal"
    assert future == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    expect = 100 + 2.5 * np.arange(48, 51) + season[:3]
    assert np.allclose(preds, expect)


def test_forecast_held_out_beats_flat_mean(spark):
    months = pd.date_range("2018-01-01", periods=60, freq="MS")
    rng = np.random.default_rng(2)
    values = 1000 + 15 * np.arange(60) + 80 * np.sin(np.arange(60) * 2 * np.pi / 12) + rng.normal(0, 10, 60)
    train = pd.DataFrame({"g": "a", "month": months[:57].date, "v": values[:57]})
    out = forecast_by_group(spark.createDataFrame(train), "g", "month", "v", 3).orderBy("month").collect()
    preds = np.array([r.forecast_sales for r in out])
    model_err = np.abs(preds - values[57:]).mean()
    naive_err = np.abs(values[:57].mean() - values[57:]).mean()
    assert model_err < naive_err / 5
    assert [r.month for r in out] == list(months[57:].date)
    assert {r.history_months for r in out} == {57}


def test_short_histories_use_the_same_method():
    one = fit_forecast(pd.Series([dt.date(2025, 3, 1)]), pd.Series([70.0]), 2)
    assert one[0] == [dt.date(2025, 4, 1), dt.date(2025, 5, 1)] and np.allclose(one[1], 70)
    months = pd.Series(pd.date_range("2025-01-01", periods=6, freq="MS"))
    assert np.allclose(fit_forecast(months, pd.Series(np.full(6, 5.0)), 3)[1], 5)
    assert fit_forecast(months, pd.Series(np.full(6, 5.0)), 1, last=dt.date(2025, 8, 31))[0] == [dt.date(2025, 9, 1)]


def test_forecast_and_segments_of_a_folder(spark, odd):
    forecast = mining.monthly_sales_forecast(spark, odd).collect()
    assert {r.month for r in forecast} == {dt.date(2026, m, 1) for m in (1, 2, 3)}
    assert len(forecast) == 3 * len({r.category for r in forecast})
    segments = mining.customer_kmeans_segments(spark, odd).collect()
    assert {r.segment for r in segments} == {0, 1, 2, 3}
    assert len(segments) == len({r.customer_id for r in segments}) == mining.customer_behaviour(spark, odd).count()
