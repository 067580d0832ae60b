import os

import pytest

from portflow.sources import files


def test_scan_csv_keeps_quotes_and_text(spark, scratch_dir):
    # Made-up CSV with a quoted comma, a doubled quote and a leading-zero code.
    path = os.path.join(scratch_dir, "ports.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('PORT,PORT NAME,TOTAL\n0101,"Alder Harbor, N",1000\n202,"Birch ""Old"" Quay",NA\n')
    df = files.normalize_headers(files.normalize_nulls(files.scan_csv(spark, path)))
    assert df.columns == ["port", "port_name", "total"]
    assert [tuple(r) for r in df.collect()] == [("0101", "Alder Harbor, N", "1000"),
                                                ("202", 'Birch "Old" Quay', None)]


def test_drop_columns_requires_presence(spark):
    df = spark.createDataFrame([(1, "x")], "a long, Point string")
    assert files.drop_columns(df, ["Point"]).columns == ["a"]
    with pytest.raises(ValueError):
        files.drop_columns(df.drop("Point"), ["Point"])


def test_header_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`Port Code` long, port_code long")
    with pytest.raises(ValueError):
        files.normalize_headers(df)


def test_landed_datasets_listed_once(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "a long")
    files.publish_snapshot(df.repartition(2), scratch_dir, "crossings")
    files.publish_snapshot(df, scratch_dir, "ports")
    files.publish_snapshot(df.limit(1), scratch_dir, "ports")
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("not a dataset")
    got = sorted(r.table_name for r in files.list_landed_datasets(spark, scratch_dir).collect())
    assert got == ["crossings", "ports"]
    assert files.scan_snapshot(spark, scratch_dir, "ports").count() == 1
