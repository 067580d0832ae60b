import math

import pytest

from portflow.plans import estimates, staging
from tests.conftest import sf_dir
from tests.oracle import duck_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, data):
    root = sf_dir(data)
    _, rows = duck_rows("SELECT measure, list(value ORDER BY value) FROM crossing_counts "
                        "WHERE measure IS NOT NULL AND value IS NOT NULL GROUP BY measure", root)
    values = dict(rows)
    for r in estimates.approx_value_quantiles(spark, root).collect():
        vs = values.get(r.measure, [])
        assert r.n == len(vs)
        for phi, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(phi * r.n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * r.n


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, data):
    root = sf_dir(data)
    _, rows = duck_rows("SELECT port_code, sum(value) / (SELECT sum(value) FROM crossing_counts "
                        "WHERE port_code IS NOT NULL AND value IS NOT NULL) FROM crossing_counts "
                        "WHERE port_code IS NOT NULL AND value IS NOT NULL GROUP BY port_code", root)
    share = {k: float(v) for k, v in rows}
    got = {r.port_code: r.est_share for r in estimates.approx_heavy_hitter_ports(spark, root).collect()}
    assert {k for k, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[k] >= 0.005 and abs(got[k] - share[k]) <= 0.001 for k in got)


def test_sampled_estimate_is_close_for_large_measures(spark):
    root = sf_dir("sf0.1")
    _, rows = duck_rows("SELECT measure, count(value), sum(value) FROM crossing_counts "
                        "WHERE measure IS NOT NULL GROUP BY measure HAVING count(value) > 0", root)
    exact = {m: (n, float(s)) for m, n, s in rows}
    got = {r.measure: (r.n_rows, r.estimated_total) for r in estimates.sampled_traffic_estimate(spark, root).collect()}
    assert set(got) == set(exact)
    for m, (n, s) in exact.items():
        assert got[m][0] == n
        if n >= 20_000:
            assert abs(got[m][1] - s) <= 0.25 * s


def test_staging_load_rejects_long_text_and_is_repeatable(spark):
    root = sf_dir("odd")
    first = {r.table_name: (r.n_rows, r.n_rejected) for r in staging.load_staging_tables(spark, root).collect()}
    second = {r.table_name: (r.n_rows, r.n_rejected) for r in staging.load_staging_tables(spark, root).collect()}
    assert first == second
    _, n = duck_rows("SELECT count(*), count(*) FILTER (WHERE length(port_name) > 4096 OR length(state) > 4096 "
                     "OR length(border) > 4096 OR length(date) > 4096 OR length(measure) > 4096) FROM crossing_counts", root)
    total, long_rows = n[0]
    assert first["crossings"] == (total - long_rows, long_rows)
    assert spark.table("staging.crossings").count() == total - long_rows
    types = dict((f.name, f.dataType.simpleString()) for f in spark.table("staging.ports").schema.fields)
    assert types["port_name"] in ("string", "varchar(4096)")


def test_partitioned_export_round_trip_and_rerun(spark, scratch_dir):
    root = sf_dir("odd")
    crossings = spark.read.parquet(f"{root}/crossing_counts.parquet")
    path = f"{scratch_dir}/export"
    counts = staging.export_partitioned(crossings, path).collect()
    assert sum(r.n_rows for r in counts) == crossings.count()
    staging.export_partitioned(crossings, path).collect()
    back = spark.read.parquet(path).drop("year", "month")
    assert back.count() == crossings.count()
    assert back.exceptAll(crossings.select(*back.columns)).count() == 0
