import hashlib
import os

import pytest

from portflow.sources import fetch_ranges

# Made-up files: empty, shorter than a range, exactly two ranges, and with characters that a range cuts apart.
FILES = {"empty.csv": b"", "short.csv": b"a,b", "even.csv": b"x" * 200, "cut.csv": "é".encode() * 333 + b"\n"}


@pytest.fixture
def manifest(spark, tmp_path):
    for name, data in FILES.items():
        (tmp_path / name).write_bytes(data)
    return spark.createDataFrame([(n, (tmp_path / n).as_uri()) for n in FILES], "file_name string, url string")


def test_ranges_join_to_the_served_files(spark, manifest, tmp_path):
    landing = tmp_path / "landing"
    rows = fetch_ranges.fetch_in_ranges(manifest, str(landing), range_bytes=100).collect()
    want = {(n, i, at, len(d[at:at + 100]), hashlib.sha256(d[at:at + 100]).hexdigest())
            for n, d in FILES.items() for i, at in enumerate(range(0, max(len(d), 1), 100))}
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert {n: (landing / n).read_bytes() for n in os.listdir(landing)} == FILES


def test_an_unreadable_range_lands_nothing(spark, manifest, tmp_path):
    broken = manifest.unionByName(spark.createDataFrame([("gone.csv", (tmp_path / "gone.csv").as_uri())], manifest.schema))
    with pytest.raises(Exception, match="gone.csv"):
        fetch_ranges.fetch_in_ranges(broken, str(tmp_path / "landing"), attempts=1)
    assert not (tmp_path / "landing").exists()


def test_a_failed_range_is_fetched_again_alone(tmp_path, monkeypatch):
    import pandas as pd

    (tmp_path / "f").write_bytes(bytes(range(100)))
    read, asked = fetch_ranges.read_range, []

    def flaky(url, first, length):
        asked.append(first)
        if asked.count(40) == 1 and first == 40:
            yield b"half a range"
            raise OSError("the line dropped")
        yield from read(url, first, length)

    monkeypatch.setattr(fetch_ranges, "read_range", flaky)
    ranges = pd.DataFrame([("f", (tmp_path / "f").as_uri(), n, 40 * n, min(40, 100 - 40 * n)) for n in range(3)],
                          columns=["file_name", "url", "range_no", "first_byte", "n_bytes"])
    list(fetch_ranges._fetch(iter([ranges]), str(tmp_path / "parts"), 3, 0))
    assert asked == [0, 40, 40, 80]
    assert b"".join((tmp_path / "parts" / f"f.{n}").read_bytes() for n in range(3)) == bytes(range(100))
