import pytest

from portflow.operators.latest import latest_per_key
from portflow.plans import  quality


def _components_by_union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, name in rows:
        a, b = find(("c", code)), find(("n", name))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        codes = [m[1] for m in members if m[0] == "c"]
        n_names = sum(1 for m in members if m[0] == "n")
        for c in codes:
            out[c] = (min(codes), len(codes), n_names)
    return out


def test_components_link_codes_through_shared_names(spark):
    # Made-up edges: codes 1 and 2 share a name, 3 is alone, 4 links to 2 via another name.
    edges = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (4, "b"), (3, "c")], "port_code long, name string")
    from portflow.operators.graph import connected_components

    got = {r.port_code: r.component_id for r in connected_components(edges, "port_code", "name").collect()}
    assert got == {1: 1, 2: 1, 4: 1, 3: 3}


def test_components_on_a_long_chain(spark):
    # Made-up chain 1 - a1 - 2 - a2 - 3 ... : one component whose id is the smallest code.
    n = 200
    rows = [(i, f"n{i}") for i in range(1, n + 1)] + [(i + 1, f"n{i}") for i in range(1, n)]
    rows += [(1000 + i, f"z{i // 2}") for i in range(6)]
    edges = spark.createDataFrame(rows, "port_code long, name string")
    from portflow.operators.graph import connected_components

    got = {r.port_code: r.component_id for r in connected_components(edges, "port_code", "name").collect()}
    assert all(got[i] == 1 for i in range(1, n + 1))
    assert got[1000] == got[1001] == 1000 and got[1002] == got[1003] == 1002 and got[1004] == 1004


def test_fingerprints_tell_rows_apart_by_the_column_that_is_null(spark):
    rows = spark.createDataFrame([("x", None, 0.0), (None, "x", 0.0), ("x", None, -0.0), (None, None, None)], "a string, b string, c double")
    assert rows.select(*quality.row_fingerprint(rows.columns)).distinct().count() == rows.distinct().count() == 3


def test_latest_rows_are_not_sorted_before_they_are_dealt_out(spark):
    rows = spark.createDataFrame([(1, "a", 2), (1, "b", 3), (None, "c", 1)], "k long, v string, t long")
    latest = latest_per_key(rows, ["k"], ["t"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.split("Exchange", 1)[1]
    assert sorted(map(tuple, latest.collect()), key=repr) == [(1, "b", 3), (None, "c", 1)]
