import datetime as dt

from pyspark.sql import functions as F

from portflow.plans.policy_impact import impact, policy_impact_estimate
from tests.conftest import sf_dir


def test_steady_years_are_expected_to_go_on(spark):
    # Made-up series: one repeats its year and halves in 2025, one is too short.
    rows = [("N", "trucks", dt.date(y, m, 1), 100 * m) for y in range(2019, 2025) for m in range(1, 13)]
    rows += [("N", "trucks", dt.date(y, m, 1), 50 * m if m < 7 else 100 * m) for y in (2025, 2026) for m in range(1, 13)]
    rows += [("S", "trucks", dt.date(2024, m, 1), 5) for m in range(1, 13)] + [("S", "trucks", dt.date(2025, 1, 1), 5)]
    totals = spark.createDataFrame(rows, "border string, cargo_type string, month_year date, total long")
    got = impact(totals).collect()
    assert len(got) == 24 and all(r.expected_count == 100 * r.month_year.month for r in got)
    assert all(r.is_affected == (r.month_year.month < 7) and r.effect_share == (-0.5 if r.is_affected else 0) for r in got)
    changed = impact(totals.withColumn("total", F.when(F.col("month_year") >= "2025-01-01", 7).otherwise(F.col("total")))).collect()
    learned = lambda rows: {(r.month_year, r.expected_count, r.lower_count, r.upper_count) for r in rows}
    assert learned(changed) == learned(got)


def test_ranges_hold_the_expectation(spark):
    rows = policy_impact_estimate(spark, sf_dir("sf0.01")).collect()
    assert rows and all(r.lower_count <= r.expected_count <= r.upper_count for r in rows)
