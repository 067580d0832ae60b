import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from portflow.plans import models
from tests.conftest import sf_dir


def _series(spark, rows):
    return spark.createDataFrame(rows, "port_code long, measure string, month_year date, total_count long")


def test_forecast_recovers_trend_and_season(spark):
    import datetime as dt

    # Made-up series: linear trend times a fixed seasonal pattern, five years, then a held-out quarter.
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.1, 1.0, 1.0, 0.9, 1.1]
    rows = []
    for i in range(63):
        y, m = 2019 + i // 12, i % 12 + 1
        rows.append((1, "Trucks", dt.date(y, m, 1), round((1000 + 10 * i) * season[m - 1])))
    hist, held = rows[:60], rows[60:]
    got = models.forecast_series(_series(spark, hist)).orderBy("month_year").collect()
    assert [r.month_year for r in got] == [r[2] for r in held]
    for r, h in zip(got, held):
        assert abs(r.forecast - h[3]) / h[3] < 0.05


def test_forecast_beats_flat_mean_on_held_out_months(spark):
    root = sf_dir("sf0.01")
    from portflow.operators.series import monthly_totals

    t = monthly_totals(spark.read.parquet(f"{root}/crossing_counts.parquet"))
    w = F.max("month_year").over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("port_code", "measure"))
    t = t.withColumn("_last", w)
    hist = t.where(F.col("month_year") < F.add_months("_last", -2)).drop("_last")
    held = t.where(F.col("month_year") >= F.add_months("_last", -2)).drop("_last")
    fc = models.forecast_series(hist).select("port_code", "measure", "month_year", "forecast")
    mean = hist.groupBy("port_code", "measure").agg(F.avg("total_count").alias("mean"))
    j = held.join(fc, ["port_code", "measure", "month_year"]).join(mean, ["port_code", "measure"])
    err = j.agg(F.avg(F.abs(F.col("forecast") - F.col("total_count"))).alias("f"),
                F.avg(F.abs(F.col("mean") - F.col("total_count"))).alias("m")).first()
    assert err.f is not None and math.isfinite(err.f)
    assert err.f <= 1.5 * err.m


def test_anomaly_model_flags_injected_spike(spark):
    import datetime as dt

    # Made-up flat series with one month multiplied by ten.
    rows = [(7, "Buses", dt.date(2020 + i // 12, i % 12 + 1, 1), 100 + (i % 3)) for i in range(36)]
    rows[17] = (7, "Buses", rows[17][2], 1000)
    out = {r.month_year: r for r in models.anomaly_scores(_series(spark, rows)).collect()}
    flagged = [m for m, r in out.items() if r.is_anomaly]
    assert flagged == [rows[17][2]]


def test_profile_clusters_cover_every_port(spark):
    root = sf_dir("sf0.01")
    out = models.port_profile_clusters(spark, root)
    codes = spark.read.parquet(f"{root}/crossing_counts.parquet").where(
        F.col("port_code").isNotNull()).select("port_code").distinct()
    assert out.count() == codes.count()
    assert out.select("cluster").distinct().count() > 1


def test_crosswalk_prefers_same_name_nearby(spark):
    # Made-up crossing sites and ports: code 1 named like port 900 and close to it.
    crossings = spark.createDataFrame(
        [("Oak Inlet", 1, 40.0, -70.0), ("Oak Inlet", 1, 40.0, -70.0), ("Pine Gate", 2, 10.0, 10.0)],
        "port_name string, port_code long, latitude double, longitude double")
    ports = spark.createDataFrame(
        [(900, "Port of Oak Inlet, SV", 2023, 40.05, -70.05), (901, "Port of Elm Bay, SV", 2023, 40.01, -70.01),
         (902, "Port of Far Away, QQ", 2023, 12.0, 12.0)],
        "port long, port_name string, year int, latitude1 double, longitude1 double")
    for c in ["total", "foreign", "domestic", "imports", "exports"]:
        ports = ports.withColumn(c, F.lit(None).cast("long"))
    got = {r.port_code: r.principal_port for r in models.code_crosswalk(crossings, ports).collect()}
    assert got == {1: 900, 2: 902}


@pytest.mark.parametrize("data", ["odd"])
def test_models_run_on_odd_rows(spark, data):
    root = sf_dir(data)
    assert models.traffic_forecast(spark, root).count() > 0
    assert models.traffic_anomaly_model(spark, root).count() > 0
    assert models.port_code_crosswalk(spark, root).count() > 0


def _crossings(spark, rows):
    """Made-up crossings of one port: (month index from 2015, measure, value, months until received)."""
    import datetime as dt

    def row(i, measure, value, late):
        month, got = dt.date(2015 + i // 12, i % 12 + 1, 1), i + late
        return ("Oak", "SV", 1, "Northern Border", month.strftime("%b %Y"), measure, value, 1.0, 2.0,
                dt.datetime(2015 + got // 12, got % 12 + 1, 14))
    return spark.createDataFrame([row(*r) for r in rows], "port_name string, state string, port_code long, border string, date string, "
                                 "measure string, value long, latitude double, longitude double, received_at timestamp")


def _table(df, folder):
    df.write.mode("overwrite").parquet(f"{folder}/crossing_counts.parquet")
    return folder


def test_nowcast_adds_what_usually_still_arrives(spark, scratch_dir):
    # Each month's trucks come in two records under two names: 80 after one month, 20 after three. Buses are complete at once.
    rows = [(i, "Trucks", 80, 1) for i in range(131)] + [(i, " trucks", 20, 3) for i in range(131)] + [(i, "Buses", 50, 1) for i in range(131)]
    got = {(r.month_year.month, r.cargo_type): r for r in models.nowcast_recent_months(spark, _table(_crossings(spark, rows), scratch_dir)).collect()}
    assert got[11, "buses"].estimated_count == got[11, "buses"].reported_count == 50
    assert got[11, "trucks"].reported_count == 80 and abs(got[11, "trucks"].estimated_count - 100) < 1e-6
    assert got[9, "trucks"].estimated_count == got[9, "trucks"].reported_count == 100


def test_level_periods_cut_where_the_level_changes():
    import numpy as np

    season = np.tile([0.7, 0.8, 1, 1.1, 1.3, 1.4, 1.3, 1.2, 1, 0.9, 0.7, 0.6], 5)
    cases = {  # made-up counts and where their periods start
        "equal": ([5] * 60, [0]), "zero": ([0] * 60, [0]), "short": ([1, 900, 1], [0]),
        "doubled": ([100] * 24 + [200] * 24, [0, 24]), "halved": ([2] * 31 + [1] * 24, [0, 31]),
        "both": ([100] * 24 + [200] * 30 + [100] * 24, [0, 24, 54]),
        "odd month": ([100] * 30 + [9000] + [100] * 30, [0]), "season": (list(1000 * season), [0]),
    }
    for name, (counts, starts) in cases.items():
        assert models.steady_periods(np.array(counts)) == starts, name


def test_forecasts_lie_in_the_next_quarter_and_revisions_raise_no_anomaly(spark, scratch_dir):
    rows = [(i, "Trucks", 100, 1) for i in range(132)] + [(100, "Trucks", 101, 5)] + [(i, "Buses", 9, 1) for i in range(60)]
    root = _table(_crossings(spark, rows), scratch_dir)
    got = models.traffic_forecast(spark, root).orderBy("month_year").collect()
    assert [(r.measure, str(r.month_year)) for r in got] == [("trucks", f"2026-0{m}-01") for m in (1, 2, 3)]
    assert all(abs(r.forecast - 100) < 1 for r in got)
    assert models.traffic_anomaly_model(spark, root).where("total_count > 150 or expected_count > 150").count() == 0


def test_forecast_accuracy_beats_last_year(spark):
    out = models.border_measure_forecast_accuracy(spark, sf_dir("sf0.01")).agg(F.sum("abs_error").alias("f"), F.sum("naive_error").alias("n"), F.count("*").alias("rows")).first()
    assert out.rows > 0 and out.f < out.n, out


def test_level_periods_hold_every_month_once(spark):
    root = sf_dir("sf0.001")
    out = models.traffic_level_periods(spark, root)
    months = models.current_totals(spark.read.parquet(f"{root}/crossing_counts.parquet")).count()
    assert out.agg(F.sum("n_months")).first()[0] == months


def test_series_side_by_side_have_the_periods_they_have_alone():
    random = np.random.default_rng(3)
    series = [np.round(np.exp(random.normal(6, 0.2, n)) * np.where(np.arange(n) < n // 2, 1, 3)).astype(int) for n in (1, 20, 60, 61, 150, 340)]
    together = models.steady_periods_of(series)
    assert together == [models.steady_periods(counts) for counts in series]
    assert together[:2] == [[0], [0]] and [30] == together[2][1:]
