"""Feed parsing and ingest checked against Python's csv module over the same lines."""

import csv
import io
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from portflow.plans import feeds
from portflow.sources import feed as feedlib
from tests.conftest import sf_dir

TOKENS = set(feedlib.MISSING_TOKENS)


def brute_files(root):
    rows = pq.read_table(f"{root}/feed_lines.parquet").to_pylist()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    out = {}
    for name, lines in by_file.items():
        lines.sort()
        texts = []
        for no, line in lines:
            if no == 1 and line.startswith("﻿"):
                line = line[1:]
            if line.endswith("\r"):
                line = line[:-1]
            texts.append(line)
        reader = csv.reader(io.StringIO("\n".join(texts)))
        records, consumed = [], 0
        for fields in reader:
            first = consumed + 1
            consumed = reader.line_num
            records.append((first, "\n".join(texts[first - 1:consumed]), fields))
        if texts[-1] == "" and (not records or records[-1][0] <= len(texts) - 1 and consumed < len(texts)):
            # csv stops before a file's final empty line; it is still a blank line.
            records.append((len(texts), "", []))
        out[name] = (texts[0], next(csv.reader([texts[0]])), records, len(lines))
    return out


def brute_parse(root):
    got_fields, ragged = [], []
    for name, (header_text, header, records, _) in brute_files(root).items():
        for first, text, fields in records:
            if first == 1 or text == "" or text == header_text:
                continue
            if len(fields) == len(header):
                got_fields += [(name, first, h, v) for h, v in zip(header, fields)]
            else:
                ragged.append((name, first, len(fields), len(header), text))
    return got_fields, ragged


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_parse_feed_lines_matches_csv_module(spark, data):
    root = sf_dir(data)
    expected, expected_ragged = brute_parse(root)
    got = [tuple(r) for r in feeds.parse_feed_lines(spark, root).collect()]
    assert sorted(got) == sorted(expected)
    got_ragged = [tuple(r) for r in feeds.ragged_feed_lines(spark, root).collect()]
    assert sorted(got_ragged) == sorted(expected_ragged)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_feed_file_profile_matches_csv_module(spark, data):
    root = sf_dir(data)
    expected = []
    for name, (header_text, header, records, n_lines) in brute_files(root).items():
        kinds = defaultdict(int)
        for first, text, fields in records:
            if first == 1:
                continue
            kind = ("blank" if text == "" else "header_repeat" if text == header_text
                    else "good" if len(fields) == len(header) else "ragged")
            kinds[kind] += 1
        expected.append((name, name.split(".")[0], n_lines, kinds["blank"], kinds["header_repeat"],
                         kinds["good"], kinds["ragged"]))
    got = [tuple(r) for r in feeds.feed_file_profile(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_records_span_blocks(spark):
    # Made-up file whose quoted field spans three lines and crosses a block boundary.
    lines = [("f.csv", 1, "A,B"), ("f.csv", 2, 'x,"one'), ("f.csv", 3, "two"),
             ("f.csv", 4, 'three"'), ("f.csv", 5, "y,z"), ("f.csv", 6, '"q""uote",w')]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    for block in [1, 2, 3, 100]:
        got = sorted(tuple(r) for r in feedlib.assemble_records(df, block).collect())
        assert got == [("f.csv", 1, "A,B"), ("f.csv", 2, 'x,"one\ntwo\nthree"'),
                       ("f.csv", 5, "y,z"), ("f.csv", 6, '"q""uote",w')]
    fields = sorted(tuple(r) for r in feedlib.record_fields(feedlib.classified_records(df)).collect())
    assert ("f.csv", 2, "B", "one\ntwo\nthree") in fields
    assert ("f.csv", 6, "A", 'q"uote') in fields


INT = re.compile(r"^[+-]?[0-9]+$")
INT0 = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _typed(v, kind):
    if v is None or kind == "text":
        return True, v
    if kind == "bigint":
        ok = bool(INT.match(v)) and -2**63 <= int(v) < 2**63
        return ok, int(v) if ok else None
    if kind == "bigint_zero_fraction":
        ok = bool(INT0.match(v)) and -2**63 <= int(v.split(".")[0]) < 2**63
        return ok, int(v.split(".")[0]) if ok else None
    ok = bool(DEC.match(v))
    return ok, float(v) if ok else None


def brute_ingest(root, dataset, fields):
    out = []
    for name, (header_text, header, records, _) in brute_files(root).items():
        if not name.startswith(dataset + "."):
            continue
        for first, text, values in records:
            if first == 1 or text == "" or text == header_text or len(values) != len(header):
                continue
            row, good = [name, first], True
            for f in fields:
                v = values[header.index(f.header)] if f.header in header else None
                v = None if v in TOKENS else v
                ok, typed = _typed(v, f.kind)
                good = good and ok
                row.append(typed)
            if good:
                out.append(tuple(row))
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_ingest_matches_brute_force(spark, data):
    from portflow.sources.ingest import CROSSINGS_FIELDS, PORTS_FIELDS

    root = sf_dir(data)
    for job, ds, fields in [(feeds.ingest_crossings_feed, "crossings", CROSSINGS_FIELDS),
                            (feeds.ingest_ports_feed, "ports", PORTS_FIELDS)]:
        got = sorted((tuple(r) for r in job(spark, root).collect()), key=repr)
        assert got == sorted(brute_ingest(root, ds, fields), key=repr)


def test_ingest_fails_without_point(spark, scratch_dir):
    from portflow.sources.ingest import ingest_dataset

    # Made-up crossings file whose header lacks Point.
    lines = [("crossings.x.csv", 1, "Port Name,State,Port Code,Border,Date,Measure,Value,Latitude,Longitude"),
             ("crossings.x.csv", 2, "A,B,1,N,Jan 2024,Trucks,5,1.0,2.0")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    with pytest.raises(ValueError, match="Point"):
        ingest_dataset(df, "crossings", scratch_dir)


def test_infer_types_rules(spark):
    # Made-up values covering each inference rule.
    rows = [("d.1", "ints", "0101"), ("d.1", "ints", "-5"), ("d.1", "ints", "NA"),
            ("d.1", "decs", "1.5"), ("d.1", "decs", "2"), ("d.1", "decs", "1e3"),
            ("d.1", "bools", "TRUE"), ("d.1", "bools", "false"),
            ("d.1", "strs", "1d"), ("d.1", "strs", "2024-01-01"), ("d.1", "seps", "1,000"),
            ("d.1", "empty", ""), ("d.1", "big", "99999999999999999999")]
    df = spark.createDataFrame(rows, "file_name string, column_name string, value string")
    from portflow.sources.ingest import infer_types

    got = {r.column_name: r.inferred_type for r in infer_types(df).collect()}
    assert got == {"ints": "bigint", "decs": "double", "bools": "boolean", "strs": "string",
                   "seps": "string", "empty": "double", "big": "double"}


def test_discover_datasets_matches_sql(spark):
    from portflow.plans import reference_sql
    from tests.oracle import assert_same_bag

    root = sf_dir("sf0.01")
    assert_same_bag(feeds.discover_datasets(spark, root), reference_sql("discover_datasets"), root)


def test_header_drift_statuses(spark):
    # Made-up headers: one as published, one reordered, one with a renamed column, BOM and CRLF.
    lines = [("crossings.a.csv", 1, "Port Name,State,Port Code,Border,Date,Measure,Value,Latitude,Longitude,Point"),
             ("crossings.b.csv", 1, "Port Name,State,Port Code,Border,Date,Measure,Value,Point,Latitude,Longitude"),
             ("ports.c.csv", 1, "﻿PORT,NAME,YEAR,TOTAL,FOREIGN,DOMESTIC,IMPORTS,EXPORTS,LATITUDE1,LONGITUDE1\r"),
             ("ports.c.csv", 2, "1,x,2023,1,1,0,1,0,1.0,2.0\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    df.write.mode("overwrite").parquet(f"{_scratch()}/feed_lines.parquet")
    got = {r.file_name: r for r in feeds.feed_header_drift(spark, _scratch()).collect()}
    assert got["crossings.a.csv"].status == "same"
    assert got["crossings.b.csv"].status == "reordered"
    c = got["ports.c.csv"]
    assert (c.status, c.missing_columns, c.extra_columns, c.has_bom, c.crlf) == \
        ("different", ["PORT NAME"], ["NAME"], True, True)


_SCRATCH = []


def _scratch():
    import tempfile

    if not _SCRATCH:
        _SCRATCH.append(tempfile.mkdtemp(prefix="portflow-feed-"))
    return _SCRATCH[0]


def test_ports_fields_match_normalised_header_names(spark, scratch_dir):
    from portflow.sources.ingest import ingest_dataset

    # Made-up ports file whose header differs from the published one only in case and order.
    lines = [("ports.x.csv", 1, "port name,Port,YEAR,total,FOREIGN,DOMESTIC,IMPORTS,EXPORTS,LATITUDE1,LONGITUDE1"),
             ("ports.x.csv", 2, '"Port of A, XX",0101,2023,10.0,5,5,NA,1,1.5,2.5')]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = ingest_dataset(df, "ports", scratch_dir).snapshot.collect()
    assert [tuple(r) for r in got] == [("ports.x.csv", 2, 101, "Port of A, XX", 2023, 10, 5, 5, None, 1, 1.5, 2.5)]


def test_headers_reach_all_blocks_of_many_files(spark, monkeypatch):
    lines = [(f"d.{f}.csv", n, f"c{f}" if n == 1 else str(n)) for f in range(3) for n in range(1, 6 * f + 3)]
    feed = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    records, headers = feedlib.assemble_records(feed), feedlib.file_headers(feed)
    want = sorted(tuple(r) for r in feedlib.with_headers(records, headers, feed).collect())
    monkeypatch.setattr(feedlib, "MAX_BROADCAST_FILES", 0)
    got = feedlib.with_headers(records, headers, feed, block_lines=4)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) == len(lines)
