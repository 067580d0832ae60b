"""Records of delivered CSV files equal those of Python's csv module, stray quotes included."""

import csv
import io
import random

from portflow.sources.feed import assemble_records, parse_record


def _made_up_file(rng: random.Random) -> str:
    """Made-up text of quotes, commas and newlines in any order, as a careless export might hold."""
    pieces = ['a', 'b c', '5" pipe', ',', ',', ',"', '",', '"', '""', '\n', '\n', '"x, y"', '"two\nlines"']
    return "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40)))


def test_records_equal_python_csv(spark):
    rng = random.Random(3)
    texts = ['5" pipe,x\n1,2\n3,4', 'a,"b"c"d,e\n1', '"open,\nto the end\n1,2'] + [_made_up_file(rng) for _ in range(400)]
    lines = [(f"f{i}", n, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"), 1)]
    feed = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    for block_lines in (2, 65536):
        got = {}
        records = assemble_records(feed, block_lines).select("file_name", "line_no", parse_record("text").alias("fields"))
        for r in records.orderBy("file_name", "line_no").collect():
            got.setdefault(r.file_name, []).append([f for f in r.fields])
        for i, text in enumerate(texts):
            want = [row or [""] for row in csv.reader(io.StringIO(text, newline=""))]
            have = got[f"f{i}"]
            # The csv module returns nothing for a last empty line.
            assert have == want or have == want + [[""]], text
