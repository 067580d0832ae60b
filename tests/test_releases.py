"""Replacement of tables, stopped at every step."""

import pytest
from pyspark.sql import functions as F

from portflow.plans.tonnage import top_ranked
from portflow.sources import files
from portflow.sources.catalog import replace_table
from portflow.sources.releases import Releases


class Stopped(Exception):
    """Stands for a run that ends without cleaning up."""


def _rows(spark, n, value):
    return spark.range(n).select("id", F.lit(value).alias("v"))


def _seen(df):
    return sorted(tuple(r) for r in df.collect())


def test_tables_of_a_release_switch_together(spark, scratch_dir):
    releases = Releases(spark, scratch_dir)
    assert releases.current() is None
    with pytest.raises(LookupError):
        releases.read("a")
    for n, value in ((1, "old"), (2, "new")):
        for table in ("a", "b"):
            releases.write(_rows(spark, n, value), table, releases.next())
        releases.make_current(n, f"source {n}")
        if n == 1:
            releases.create_views({"a": "released_a", "b": "released_b"})
    views = [spark.table(f"released_{t}.{t}") for t in "ab"]
    assert [_seen(v) for v in views] == [[(0, "new"), (1, "new")]] * 2
    assert releases.made_from("source 1") == 1 and releases.made_from("other") is None

    # A run that stops after its first table leaves both tables as they were.
    releases.write(_rows(spark, 5, "half"), "a", releases.next())
    assert releases.current() == 2 and [_seen(v) for v in views] == [[(0, "new"), (1, "new")]] * 2
    assert releases.next() == 3
    with pytest.raises(ValueError):
        releases.write(_rows(spark, 1, "x"), "a", 2)

    releases.make_current(1)
    assert [_seen(spark.table(f"released_{t}.{t}")) for t in "ab"] == [[(0, "old")]] * 2
    assert _seen(releases.read("b", 2)) == [(0, "new"), (1, "new")]
    assert releases.next() == 3 and releases.log()[-1].source == "source 1"


@pytest.mark.parametrize("step", ["write", "make_current", "show"])
def test_a_stopped_replacement_leaves_the_table_whole(spark, monkeypatch, step):
    table = f"stopped_in_{step}"
    for value in ("first", "second"):
        replace_table(_rows(spark, 2, value), table, "replaced")

    def stop(*args, **kwargs):
        raise Stopped

    with monkeypatch.context() as patch:
        if step == "write":  # some of the new rows are written before the stop
            write = Releases.write
            patch.setattr(Releases, "write", lambda self, df, *at: (write(self, df.limit(1), *at), stop()))
        elif step == "make_current":
            patch.setattr(Releases, "make_current", stop)
        else:
            make_current = Releases.make_current
            patch.setattr(Releases, "make_current", lambda self, *at: (make_current(self, *at), stop()))
        with pytest.raises(Stopped):
            replace_table(_rows(spark, 3, "third"), table, "replaced")
    assert _seen(spark.table(f"replaced.{table}")) == [(0, "second"), (1, "second")]
    # The next run works from its own source, and another schema replaces the old one.
    assert _seen(replace_table(spark.range(1).toDF("only"), table, "replaced")) == [(0,)]


def test_a_table_can_be_made_from_its_own_rows(spark):
    replace_table(_rows(spark, 2, "x"), "grows", "replaced")
    both = spark.table("replaced.grows").unionByName(_rows(spark, 1, "y"))
    assert _seen(replace_table(both, "grows", "replaced")) == [(0, "x"), (0, "y"), (1, "x")]


def test_snapshots_are_replaced_whole(spark, scratch_dir):
    files.publish_snapshot(_rows(spark, 2, "x"), scratch_dir, "s")
    with pytest.raises(Exception, match="made to fail"):
        files.publish_snapshot(_rows(spark, 9, "y").withColumn("v", F.raise_error(F.lit("made to fail")).cast("string")), scratch_dir, "s")
    assert _seen(files.scan_snapshot(spark, scratch_dir, "s")) == [(0, "x"), (1, "x")]


def test_ranks_with_ties(spark):
    values = [3.0, 1.0, None, 3.0, 2.0, 2.0, 2.0, 0.5]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    assert _seen(top_ranked(df, "v", 3, "r")) == [(2.0, 3)] * 3 + [(3.0, 1)] * 2
    assert _seen(top_ranked(df, "v", 99, "r"))[0] == (0.5, 7)
    assert _seen(top_ranked(df.where("v is null"), "v", 3, "r")) == []
