"""Jobs that keep history and correct it: tonnage periods, vintages, repairs and withdrawals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portflow.plans import quality, tonnage_history
from tests.conftest import sf_dir


def test_tonnage_history_is_the_same_in_any_order_of_years(spark, scratch_dir):
    # Made-up reports of one port: 10, 10, no report, 10, 20, 10.
    years = {2000: 10, 2001: 10, 2003: 10, 2004: 20, 2005: 10}
    want = [(2000, 2003, 3, 10, False), (2004, 2004, 1, 20, False), (2005, 2005, 1, 10, True)]
    for order in (sorted(years), sorted(years, reverse=True), [2003, 2005, 2000, 2004, 2001, 2001]):
        job = tonnage_history.TonnageHistory(spark, f"{scratch_dir}/{'-'.join(map(str, order))}")
        for year in order:
            job.merge(spark.createDataFrame([(7, year, years[year], None, None, 1, 2)],
                                            "port long, year int, total long, foreign long, domestic long, imports long, exports long"))
        got = job.periods().orderBy("valid_from").select("valid_from", "valid_to", "n_reports", "total", "is_current")
        assert [tuple(r) for r in got.collect()] == want


def test_months_in_other_forms(spark):
    # Made-up month texts, all received in March 2024.
    cases = {"2024-01": "Jan 2024", " january 2023 ": "Jan 2023", "Mar 24": "Mar 2024", "apr 24": "Apr 1924", "2024-13": None,
             "Janu 2024": None, "Jan  24": None, "Jan 24\n": None, None: None, "": None}
    rows = spark.createDataFrame([(k, dt.datetime(2024, 3, 5)) for k in cases], "date string, received_at timestamp")
    got = rows.select("date", quality.other_month_text(F.col("date"), F.col("received_at")).alias("text")).collect()
    assert {r.date: r.text for r in got} == cases


def test_repair_keeps_every_row(spark, scratch_dir):
    crossings = spark.read.parquet(f"{sf_dir('sf0.001')}/crossing_counts.parquet")
    quarantined, clean = quality.split_bad_crossings(crossings, scratch_dir)
    for _ in range(2):
        repaired, remaining, counted = quality.repair_quarantined(quarantined, clean, scratch_dir)
        assert 0 < repaired.count() == quarantined.count() - remaining.count()
        assert counted.count() + remaining.count() == crossings.count()
        assert counted.where(~quality.is_month_text("date")).count() == 0
