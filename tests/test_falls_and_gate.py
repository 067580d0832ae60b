import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from portflow.plans import archive
from portflow.plans.delivery_gate import DeliveryGate
from portflow.plans.descriptions import incremental_port_description
from portflow.plans.tonnage import import_exposure_rank, share_band_distribution, top_ports_by_foreign_tonnage
from portflow.plans.marts import build_port_tonnage


def test_text_survives_the_archive(spark, scratch_dir):
    # Made-up names with everything that CSV gives a meaning to.
    names = ['a,b', 'say "hi"', "two\nlines", "cr\rhere", "cr\r\nlf", " blanks ", "back\\slash", "\\\"", "NA", "", None, "'", "#no comment", "é", '"', "﻿x"]
    rows = [(n, "S", i, "B", "Jan 2024", "Trucks", -i, x, 0.1 + i, dt.datetime(2024, 1, 1)) for i, n in enumerate(names) for x in (1e-7, float("inf"))]
    schema = "port_name string, state string, port_code long, border string, date string, measure string, value long, latitude double, longitude double, received_at timestamp"
    archive.write_csv_archive(spark.createDataFrame(rows, schema), f"{scratch_dir}/csv")
    got = archive.read_csv_archive(spark, f"{scratch_dir}/csv").collect()
    want = [(None if r[0] in ("NA", "") else r[0], *r[1:7], r[7] if r[7] < 1 else None, r[8]) for r in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_the_gate_holds_faulty_deliveries_only(spark, scratch_dir):
    # Made-up deliveries of 26 months; three later ones have a fault each, and the last is sound.
    rng = random.Random(1)
    months = [dt.datetime(2020 + m // 12, m % 12 + 1, 14) for m in range(30)]
    rows = []
    for m, at in enumerate(months):
        for i in range(100 + 5 * m):
            value = int(rng.lognormvariate(5, 1)) + 1
            rows.append((1000 + i if m == 28 else i % 40, None if m == 27 else 1000 * value if m == 26 else value, at))
    crossings = spark.createDataFrame(rows, "port_code long, value long, received_at timestamp")
    gate = DeliveryGate(spark, scratch_dir)
    held = {r.delivery_month: r.reason for r in gate.load(crossings).where("is_held").collect()}
    assert sorted(held) == [m.date().replace(day=1) for m in months[26:29]] and all(held.values())
    assert gate.accepted().count() + gate.held().count() == len(rows) and gate.held().select("delivery_month").distinct().count() == 3
    first = min(held)
    early = {r.delivery_month: r.is_held for r in gate.load(crossings.where(F.col("received_at") < months[28])).collect()}
    assert early[first] and sum(early.values()) == 2  # later deliveries change no verdict
    gate.release(first)
    assert first not in {r.delivery_month for r in gate.load(crossings).where("is_held").collect()}
    assert gate.accepted().where(F.col("received_at") == months[26]).count() == 100 + 5 * 26
