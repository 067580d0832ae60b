"""Streams keep every row, however deliveries are cut into files and whatever order these arrive in."""

import os
import time
from datetime import datetime

import pytest

from portflow.session import read_if_present

SCHEMA = ("port_name string, state string, port_code long, border string, date string, measure string, value long, "
          "latitude double, longitude double, received_at timestamp")


def _deliver(spark, folder, files):
    """Made-up deliveries: each a list of (name, code, value, received_at), one stream batch per delivery."""
    for n, rows in enumerate(files):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        data = [(name, "SV", code, "Northern Border", "Jan 2024", "Trucks", value, 1.0, 2.0, datetime.fromisoformat(at))
                for name, code, value, at in rows]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for f in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, f), (time.time() - 1000 + 10 * n,) * 2)


INSTANT, EARLIER = "2024-02-14T00:00:00", "2024-02-10T00:00:00"


def test_only_a_missing_path_is_an_empty_table(spark, scratch_dir):
    assert read_if_present(spark, f"{scratch_dir}/none", "a long") is None
    with pytest.raises(Exception):
        read_if_present(spark, f"{scratch_dir}/none", "a long", "no_such_format")
