"""Crossings are split into clean and quarantined ones without sorting them."""

from datetime import datetime

from portflow.plans import quality


def test_splitting_crossings_holds_no_rows_back(spark, scratch_dir, monkeypatch):
    """A plan with a sort would keep all rows of a task in memory; the rows are made up for the test."""
    limits = []
    write = type(spark.range(1).write).parquet

    def noted(self, path, *args, **kwargs):
        limits.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", noted)
    rows = [("A", "SV", code, "Northern Border", date, "Trucks", 1, 1.0, 2.0, datetime(2024, 2, 1)) for code, date in ((1, "Jan 2024"), (None, "Jan 2024"), (2, "2024-01"))]
    crossings = spark.createDataFrame(rows, "port_name string, state string, port_code long, border string, date string, measure string, value long, "
                                            "latitude double, longitude double, received_at timestamp")
    quarantined, clean = quality.split_bad_crossings(crossings, scratch_dir)
    repaired, remaining, clean = quality.repair_quarantined(quarantined, clean, scratch_dir)
    assert (repaired.count(), remaining.count(), clean.count()) == (1, 1, 2)
    assert limits[0] > 2 and limits[1] > 2  # more than the two partitions written; otherwise Spark sorts
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
