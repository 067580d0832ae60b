"""Tables that follow changes, against the same tables built in full."""

from collections import Counter

from pyspark.sql import functions as F

from portflow.plans import feeds
from portflow.plans.descriptions import PortDescriptions
from portflow.plans.marts import port_description, port_tonnage
from portflow.sources.column_types import ColumnTypes
from tests.conftest import sf_dir


def test_descriptions_follow_changes_in_any_order(spark, scratch_dir):
    # Made-up deliveries: repeats, NULLs, a port that appears and one that vanishes.
    rows = [("A", "x", 1, "old"), ("A", "x", 1, "old"), ("B", None, 1, "old"), ("C", "x", 2, "bad"), (None, "y", 3, "new"), ("A", "x", 1, "new"), ("N", "x", None, "new")]
    crossings = spark.createDataFrame(rows, "port_name string, state string, port_code long, delivery string")
    ports = spark.createDataFrame([(c, n, 9, 9, 0, 9, 0, 1.0, 1.0) for c, n in ((1, "One"), (1, "One"), (1, "Uno"), (2, "Two"), (3, None), (4, "Four"))],
                                  "port long, port_name string, total long, foreign long, domestic long, imports long, exports long, latitude1 double, longitude1 double")
    of = lambda *names: crossings.where(F.col("delivery").isin(*names))
    changes = {"add old": {"added": of("old", "bad")}, "add new": {"added": of("new")}, "take bad": {"withdrawn": of("bad")}}
    want = {n: Counter(map(tuple, port_description(of(*n), ports).collect())) for n in (("old", "bad"), ("old", "new"))}
    for order in (["add old", "add new", "take bad"], ["take bad", "add new", "add old"]):
        job = PortDescriptions(spark, f"{scratch_dir}/{order[0]}")
        made = [job.apply(name, ports, **changes[name]) for name in order]
        assert job.apply(order[-1], ports, **changes[order[-1]]) == made[-1] == 3  # a repeated change counts once
        now = {tuple(r)[:4]: r.copies for r in job.releases.read("port_description").collect()}
        assert now == want["old", "new"]
        full = port_tonnage(ports, of("old", "new"))
        assert sorted(map(str, job.releases.read("port_tonnage").collect())) == sorted(map(str, full.collect()))
        if order[0] == "add old":
            first, last = want["old", "bad"], want["old", "new"]
            got = {tuple(r)[:4]: tuple(r)[4:] for r in job.changes(made[0], made[-1]).collect()}
            assert got == {k: (first[k], last[k]) for k in first | last if first[k] != last[k]}


def test_type_history_ends_at_the_inferred_types(spark, scratch_dir):
    lines = spark.read.parquet(f"{sf_dir('sf0.01')}/feed_lines.parquet").cache()
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    types = ColumnTypes(spark, scratch_dir)
    assert types.add(lines.where(F.col("file_name").isin(files[1::2]))) == len(files[1::2])
    assert types.add(lines) == len(files[::2]) and types.add(lines) == 0
    last = {}
    for r in types.history().orderBy("file_name").collect():
        assert r.old_type == last.get((r.dataset, r.column_name)) != r.new_type
        last[r.dataset, r.column_name] = r.new_type
    assert last == {(r.dataset, r.column_name): r.inferred_type for r in feeds.infer_column_types(spark, sf_dir("sf0.01")).collect()}


def test_types_change_with_the_file_that_changes_them(spark, scratch_dir):
    # Made-up deliveries: b turns from integers into decimals, c appears late, an empty file changes nothing.
    content = {"d.1.csv": ["a,b", "1,2"], "d.2.csv": ["a,b,c", "7,2.5,true", ",,"], "d.3.csv": ["a"], "d.4.csv": ["a", "x"]}
    lines = spark.createDataFrame([(f, i + 1, t) for f, ts in content.items() for i, t in enumerate(ts)], "file_name string, line_no long, line string")
    types = ColumnTypes(spark, scratch_dir)
    types.add(lines)
    got = {tuple(r)[1:] for r in types.history().collect()}
    assert got == {("a", "d.1.csv", None, "bigint", 1, 0), ("b", "d.1.csv", None, "bigint", 1, 0), ("b", "d.2.csv", "bigint", "double", 2, 1),
                   ("c", "d.2.csv", None, "boolean", 1, 1), ("a", "d.4.csv", "bigint", "string", 3, 1)}
