"""Hand-checked results on a tiny made-up delivery, read through the headed-CSV path."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from portflow.plans import marts
from portflow.plans.traffic import traffic_by_month_and_type, year_over_year
from portflow.sources import files

# Made-up crossings: spaced headers, a leading-zero code, an exact repeat, two spellings of a month,
# missing-value tokens, an all-NULL group, two names under one code, an unmatched and a NULL code.
CROSSINGS_CSV = """Port Name,State,Port Code,Date,Measure,Value,Point
Alder Gate,North,0101,Jan 2024,Trucks,100,POINT (-70 45)
Alder Gate,North,0101,Jan 2024,Trucks,100,POINT (-70 45)
Alder Gate,North,0101,JAN 2024,Trucks,50,POINT (-70 45)
Alder Gate,North,0101,Feb 2024,Trucks,200,POINT (-70 45)
Alder Gate,North,0101,Jan 2025,Trucks,150,POINT (-70 45)
Birch Ford,South,202,Jan 2024,Pedestrians,40,POINT (-106 31)
Birch Ford,South,202,Jan 2024,Pedestrians,NA,POINT (-106 31)
Birch Ford,South,202,Feb 2024,Pedestrians,,POINT (-106 31)
Birch Ford East,South,202,Jan 2025,Pedestrians,60,POINT (-106 31)
Lone Pass,N/A,999,Jan 2024,Trucks,50,
Unlisted,North,,Jan 2024,Buses,7,
"""

# Made-up ports: band edges, a repeated row, a NULL and a zero total, shares outside [0, 1],
# and a share a 32-bit float would move across the 0.2 edge.
PORTS_CSV = """PORT,PORT NAME,TOTAL,FOREIGN,DOMESTIC,IMPORTS,EXPORTS,LATITUDE1,LONGITUDE1
101,"Alder Harbor, N",1000,200,800,200,0,45.0,-70.0
202,"Birch ""Old"" Quay",1000,600,400,400,200,31.5,-106.5
303,Cedar Bay,500,500,0,450,50,29.0,-95.0
303,Cedar Bay,500,500,0,450,50,29.0,-95.0
404,Dune Point,,10,10,5,5,33.0,-118.0
505,Elm Dock,100,120,-20,70,50,40.0,-74.0
606,Fir Sound,100000000,20000001,79999999,20000001,0,47.5,-122.5
707,Gull Reef,0,0,0,0,0,25.0,-80.0
"""


@pytest.fixture
def golden(spark, scratch_dir):
    paths = {}
    for name, text in [("crossings", CROSSINGS_CSV), ("ports", PORTS_CSV)]:
        paths[name] = os.path.join(scratch_dir, f"{name}.csv")
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    c = files.normalize_headers(files.drop_columns(files.normalize_nulls(files.scan_csv(spark, paths["crossings"])),
                                                   ["Point"]))
    c = c.withColumn("port_code", F.col("port_code").cast("bigint")).withColumn("value", F.col("value").cast("bigint"))
    p = files.normalize_headers(files.normalize_nulls(files.scan_csv(spark, paths["ports"])))
    for col in ["port", "total", "foreign", "domestic", "imports", "exports"]:
        p = p.withColumn(col, F.col(col).cast("bigint"))
    for col in ["latitude1", "longitude1"]:
        p = p.withColumn(col, F.col(col).cast("double"))
    return c, p


def test_golden_port_tonnage(golden):
    c, p = golden
    got = {(r.port, r.binned_foreign_pct, r.binned_domestic_pct, r.binned_import_pct, r.binned_export_pct, r.port_type)
           for r in marts.port_tonnage(p, c).collect()}
    assert got == {
        (101, "0-20%", "60-80%", "0-20%", "0-20%", "Border"),
        (202, "40-60%", "20-40%", "20-40%", "0-20%", "Border"),
        (303, "80-100%", "0-20%", "80-100%", "0-20%", "Non-Border"),
        (404, "N/A", "N/A", "N/A", "N/A", "Non-Border"),
        (505, "N/A", "N/A", "60-80%", "40-60%", "Non-Border"),
        (606, "20-40%", "60-80%", "20-40%", "0-20%", "Non-Border"),
        (707, "N/A", "N/A", "N/A", "N/A", "Non-Border"),
    }
    assert marts.port_tonnage(p, c).count() == 7


def test_golden_zero_total_raises_when_strict(golden):
    c, p = golden
    with pytest.raises(Exception):
        marts.port_tonnage(p, c, strict=True).collect()


def test_golden_monthly_traffic(golden):
    c, _ = golden
    got = sorted((tuple(r) for r in marts.port_monthly_traffic(c).collect()), key=repr)
    d = dt.date
    assert got == sorted([
        ("Alder Gate", 101, d(2024, 1, 1), "Trucks", 250), ("Alder Gate", 101, d(2024, 2, 1), "Trucks", 200),
        ("Alder Gate", 101, d(2025, 1, 1), "Trucks", 150), ("Birch Ford", 202, d(2024, 1, 1), "Pedestrians", 40),
        ("Birch Ford", 202, d(2024, 2, 1), "Pedestrians", None),
        ("Birch Ford East", 202, d(2025, 1, 1), "Pedestrians", 60),
        ("Lone Pass", 999, d(2024, 1, 1), "Trucks", 50), ("Unlisted", None, d(2024, 1, 1), "Buses", 7),
    ], key=repr)


def test_golden_port_description(golden):
    c, p = golden
    from collections import Counter

    got = Counter(tuple(r) for r in marts.port_description(c, p).collect())
    assert got == Counter({("Alder Harbor, N", "Alder Gate", "North", 101): 5,
                           ('Birch "Old" Quay', "Birch Ford", "South", 202): 3,
                           ('Birch "Old" Quay', "Birch Ford East", "South", 202): 1})


def test_golden_yearly_change(golden):
    c, _ = golden
    got = {(r.month_year, r.cargo_type): (r.total_count, r.prior_count, r.abs_change, r.pct_change)
           for r in year_over_year(traffic_by_month_and_type(c)).collect()}
    d = dt.date
    assert got[(d(2025, 1, 1), "Pedestrians")] == (60, 40, 20, 0.5)
    assert got[(d(2025, 1, 1), "Trucks")] == (150, 300, -150, -0.5)
    assert got[(d(2024, 2, 1), "Pedestrians")] == (None, None, None, None)
    assert len(got) == 7
