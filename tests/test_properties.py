"""Laws of the reporting tables on generated crossings and port rows, and plan checks."""

import contextlib
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portflow.plans import marts
from tests.conftest import sf_dir

CROSSING_SCHEMA = ("port_name string, state string, port_code long, border string, date string, "
                   "measure string, value long, latitude double, longitude double, received_at timestamp")
PORT_SCHEMA = ("port long, port_name string, year int, total long, foreign long, domestic long, "
               "imports long, exports long, latitude1 double, longitude1 double")

# Generated rows mix spellings, odd month texts, NULLs and repeats on purpose.
names = st.sampled_from(["Alder Gate", "alder gate", "Alder Gate ", "Birch Ford", None])
codes = st.sampled_from([101, 202, 303, None])
dates = st.sampled_from(["Jan 2024", "JAN 2024", " Feb 2024", "2024-01", "Jan 24", "January 2024", None])
measures = st.sampled_from(["Trucks", "Buses", "TRUCKS", None])
values = st.one_of(st.none(), st.integers(min_value=-5, max_value=10_000))
stamps = st.datetimes(min_value=dt.datetime(2024, 1, 1),
                      max_value=dt.datetime(2024, 1, 3))
crossing_rows = st.lists(st.tuples(names, st.just("North"), codes, st.just("Northern Border"), dates,
                                   measures, values, st.just(45.0), st.just(-70.0), stamps),
                         min_size=0, max_size=40)
parts = st.one_of(st.none(), st.integers(min_value=-10, max_value=2_000))
port_rows = st.lists(st.tuples(st.sampled_from([101, 202, 404]), st.sampled_from(["Port of A, XX", "Port of B, YY"]),
                               st.just(2023), st.one_of(st.none(), st.sampled_from([0, 1000, 100_000_000])),
                               parts, parts, parts, parts, st.just(45.0), st.just(-70.0)),
                     min_size=0, max_size=12)


@settings(max_examples=8, deadline=None)
@given(rows=crossing_rows)
def test_monthly_traffic_preserves_total(spark, rows):
    c = spark.createDataFrame(rows, CROSSING_SCHEMA)
    got = marts.port_monthly_traffic(c).agg(F.sum("monthly_count")).first()[0]
    assert got == c.agg(F.sum("value")).first()[0]


@settings(max_examples=8, deadline=None)
@given(crossings=crossing_rows, ports=port_rows)
def test_tonnage_equals_join_then_distinct(spark, crossings, ports):
    from portflow.functions import presence_label, share_band, share_of

    c = spark.createDataFrame(crossings, CROSSING_SCHEMA)
    p = spark.createDataFrame(ports, PORT_SCHEMA)
    got = marts.port_tonnage(p, c)
    # The plain form: join every crossing row, compute per joined row, then remove repeats.
    joined = p.join(c, p["port"] == c["port_code"], "left")
    shares = [("foreign", "foreign_pct"), ("domestic", "domestic_pct"), ("imports", "import_pct"),
              ("exports", "export_pct")]
    naive = joined.select(
        p["port"], p["port_name"], p["total"].alias("total_tonnage"), p["latitude1"].alias("latitude"),
        p["longitude1"].alias("longitude"), *[share_of(p[a], p["total"]).alias(n) for a, n in shares],
        *[share_band(share_of(p[a], p["total"])).alias("binned_" + n) for a, n in shares],
        presence_label(c["port_code"]).alias("port_type")).distinct()
    assert got.exceptAll(naive).count() == 0 and naive.exceptAll(got).count() == 0


@settings(max_examples=8, deadline=None)
@given(crossings=crossing_rows, ports=port_rows)
def test_description_count_is_sum_of_products(spark, crossings, ports):
    c = spark.createDataFrame(crossings, CROSSING_SCHEMA)
    p = spark.createDataFrame(ports, PORT_SCHEMA)
    from collections import Counter

    fc = Counter(r[2] for r in crossings if r[2] is not None)
    pc = Counter(r[0] for r in ports)
    assert marts.port_description(c, p).count() == sum(n * pc[k] for k, n in fc.items())


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_tonnage_plan_reads_only_the_code_of_crossings(spark):
    root = sf_dir("sf0.001")
    c = spark.read.parquet(f"{root}/crossing_counts.parquet")
    p = spark.read.parquet(f"{root}/port_trade.parquet")
    plan = _plan(marts.port_tonnage(p, c))
    assert "ReadSchema: struct<port_code:bigint>" in plan
    assert "PushedFilters: [IsNotNull(port_code)]" in plan


def test_reporting_plans_run_without_python(spark):
    root = sf_dir("sf0.001")
    c = spark.read.parquet(f"{root}/crossing_counts.parquet")
    p = spark.read.parquet(f"{root}/port_trade.parquet")
    for df in [marts.port_tonnage(p, c), marts.port_monthly_traffic(c), marts.port_description(c, p)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
