"""k-means peer groups against a brute-force implementation; forecast against a direct least-squares fit."""

import numpy as np
import pytest

from milkrun.plans.peer_groups import kpi_clusters, monthly_volume_forecast, platform_kpi_clusters_job
from milkrun.plans.scorecard import KPIS, annual_scorecard_job
from milkrun.sources.warehouse import Warehouse


def brute_force_kmeans(points: np.ndarray, k: int):
    centres = points[:k].copy()
    assign = None
    while True:
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(len(centres)):
            if (assign == j).any():
                centres[j] = points[assign == j].mean(axis=0)
    return assign, np.sqrt(((points - centres[assign]) ** 2).sum(axis=1))


def test_clusters_match_brute_force(spark, sf01):
    card = annual_scorecard_job(spark, sf01)
    rows = sorted((r for r in card.collect() if all(r[c] is not None for c in KPIS)),
                  key=lambda r: (r["year"], r["platform_id"]))
    x = np.array([[r[c] for c in KPIS] for r in rows], dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    want_assign, want_dist = brute_force_kmeans(z, 4)
    got = {(r["year"], r["platform_id"]): r for r in platform_kpi_clusters_job(spark, sf01).collect()}
    assert len(got) == len(rows)
    for r, a, d in zip(rows, want_assign, want_dist):
        g = got[(r["year"], r["platform_id"])]
        assert g["cluster"] == a
        assert g["distance"] == pytest.approx(d, rel=1e-6, abs=1e-9)


def test_clusters_with_constant_kpi_and_few_points(spark):
    # made-up scorecard rows: one KPI constant, fewer distinct profiles than clusters
    rows = [(2018, i, 1.0, float(i % 2), 2.0, 0.5, 0.5) for i in range(6)] + [(2019, 1, None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "year int, platform_id long, volume_per_vehicle double, density double, "
                                     "cost_per_litre double, compliance double, adherence double")
    out = {r["platform_id"]: r for r in kpi_clusters(df).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4, 5]
    assert out[0]["cluster"] == 0 and out[1]["cluster"] == 1
    assert all(r["distance"] == pytest.approx(0.0) for r in out.values())


def test_forecast_matches_least_squares(spark, sf01):
    w = Warehouse(spark, sf01)
    monthly = {}
    for r in w.delivery.groupBy("platform_id", "base_date").sum("volume").collect():
        key = (r["platform_id"], r["base_date"].year * 12 + r["base_date"].month - 1)
        monthly[key] = monthly.get(key, 0.0) + float(r[2])
    out = monthly_volume_forecast(w.delivery, w.platform_target).collect()
    assert out
    for r in out[:40]:
        pts = sorted((x, y) for (p, x), y in monthly.items() if p == r["platform_id"])
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys.mean())
        x = xs.max() + r["months_ahead"]
        assert r["forecast_volume"] == pytest.approx(max(0.0, intercept + slope * x), rel=1e-6, abs=1e-3)
