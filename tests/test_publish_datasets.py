import pytest

from portflow.plans import feeds
from portflow.sources.files import scan_snapshot
from portflow.sources.ingest import publish_datasets
from portflow.sources.releases import Releases
from tests.conftest import sf_dir


def test_any_dataset_is_published_with_its_types(spark, scratch_dir):
    # Made-up delivery of a dataset that no job knows, in two files with different columns.
    files = {"ferry trips.2026-01-01.000001.csv": ["Id,Name,Late", "007,Ann,true", "8,NA,FALSE", "9,x"],
             "ferry trips.2026-02-01.000002.csv": ["Name,Id,Fare", '"a, b",7,1.5', "Ann,+7,2"]}
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    got = publish_datasets(spark.createDataFrame(rows, "file_name string, line_no long, line string"), scratch_dir)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        ("Fare", "double", 4, 2, 2), ("Id", "bigint", 4, 0, 2), ("Late", "boolean", 4, 2, 2), ("Name", "string", 4, 1, 2)]
    snapshot = scan_snapshot(spark, scratch_dir, "ferry trips")
    assert sorted(r.Id for r in snapshot.collect()) == [7, 7, 7, 8]
    assert [r.raw for r in scan_snapshot(spark, f"{scratch_dir}/_ragged", "records").collect()] == ["9,x"]


def test_a_stopped_run_leaves_the_published_rows(spark, scratch_dir, monkeypatch):
    lines = lambda *values: spark.createDataFrame([("d.1.csv", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, line string")
    publish_datasets(lines("Id", "1"), scratch_dir)
    with monkeypatch.context() as patched:
        patched.setattr(Releases, "make_current", lambda *_: 1 / 0)  # the run stops after its rows are written
        with pytest.raises(ZeroDivisionError):
            publish_datasets(lines("Id", "2"), scratch_dir)
    assert [r.Id for r in scan_snapshot(spark, scratch_dir, "d").collect()] == [1]
    publish_datasets(lines("Id", "3"), scratch_dir)
    assert [r.Id for r in scan_snapshot(spark, scratch_dir, "d").collect()] == [3]


def test_headers_that_differ_in_case_are_two_columns(spark, scratch_dir):
    rows = [("d.1.csv", i + 1, line) for i, line in enumerate(["Name,NAME", "x,1", "y,NA"])]
    got = publish_datasets(spark.createDataFrame(rows, "file_name string, line_no long, line string"), scratch_dir)
    assert {tuple(r)[1:] for r in got.collect()} == {("Name", "string", 2, 0, 2), ("NAME", "bigint", 2, 1, 1)}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_published_columns_are_those_inferred(spark, data):
    root = sf_dir(data)
    got = {tuple(r)[:3]: r for r in feeds.publish_feed_datasets(spark, root).collect()}
    want = {tuple(r)[:3] for r in feeds.infer_column_types(spark, root).collect() if r.column_name != "Point"}
    assert set(got) == want and all(r.n_nulls + r.n_distinct <= r.n_rows for r in got.values())
