"""Rows are dealt out once, and text stays where it is read, as the plans tell."""

import re
from datetime import datetime
from portflow.plans.marts import port_monthly_traffic
from portflow.sources.feed import assemble_records


def shuffles(df) -> list[str]:
    """The shuffles in the plan of a table that wasn't computed yet."""
    return re.findall(r"(?<!Broadcast)Exchange (.*)", df._jdf.queryExecution().executedPlan().toString())


def test_only_lines_of_spanning_records_are_shuffled(spark):
    # Made-up file: one record spans two lines.
    lines = spark.createDataFrame([("d.csv", i + 1, t) for i, t in enumerate(["a,b", '1,"x', 'y"', "2,z"])], "file_name string, line_no long, line string")
    records = assemble_records(lines)
    (shuffle,) = shuffles(records)
    assert shuffle.startswith("SinglePartition")
    assert sorted(r.text for r in records.collect()) == ['1,"x\ny"', "2,z", "a,b"]
