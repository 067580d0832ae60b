"""Delivered CSV files, one row per physical line, turned back into CSV records.

Input: ``(file_name, line_no, line)``. A record normally is one line, but a
quoted field may hold a newline, so a record can span lines. A quote opens a
field only at the field's start; elsewhere it is text. Whether a line starts a
record therefore depends on the lines before it: a prefix scan over the state
"inside a quoted field". For each line with a quote, its effect on that state is
worked out for both possible states before it. Only these effects are scanned,
first within blocks of ``BLOCK_LINES`` and then over blocks, so a whole file
never passes through one task, and the text of ordinary records isn't shuffled.

Fields are matched JVM-side with regular expressions and unquoted (``""`` inside
a quoted field reads as one quote). No Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.session import checkpoint_root

BLOCK_LINES = 65536

BOM = "﻿"

# The inside of a quoted field, up to its closing quote or the end of the text.
QUOTED = '[^"]*+(?:""[^"]*+)*+'
# A whole field; text may follow a closing quote.
FIELD = f'(?:"{QUOTED}"[^,]*+|[^",][^,]*+|)'
# A line that ends inside a quoted field, if it starts outside one or inside one.
OPENS = f'^(?:{FIELD},)*+"{QUOTED}\\z'
STAYS_OPEN = f'^{QUOTED}(?:\\z|"[^,]*+,(?:{FIELD},)*+"{QUOTED}\\z)'

# Default missing-value tokens of the ingest, matched exactly.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
                  "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Header of each delivered dataset, in the published order.
EXPECTED_HEADERS = {
    "crossings": ["Port Name", "State", "Port Code", "Border", "Date", "Measure", "Value",
                  "Latitude", "Longitude", "Point"],
    "ports": ["PORT", "PORT NAME", "YEAR", "TOTAL", "FOREIGN", "DOMESTIC", "IMPORTS", "EXPORTS",
              "LATITUDE1", "LONGITUDE1"],
}


def dataset_of(file_name) -> Column:
    """The dataset a file belongs to: its name before the first dot."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, ".", 1)


def clean_lines(feed_lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return per line and the byte-order mark of line 1.

    Adds ``had_cr`` and ``had_bom`` so delivery checks can report them.
    """
    line = F.col("line")
    had_bom = (F.col("line_no") == 1) & line.startswith(BOM)
    had_cr = line.endswith("\r")
    text = F.when(had_bom, F.expr("substr(line, 2)")).otherwise(line)
    text = F.regexp_replace(text, "\r\\z", "")
    return feed_lines.select("file_name", "line_no", text.alias("text"),
                             had_cr.alias("had_cr"), had_bom.alias("had_bom"))


def split_fields(text) -> Column:
    """Split a CSV record into raw fields at commas outside quoted fields."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(f',("{QUOTED}(?:"[^,]*+|\\z)|[^,]*+)'), F.lit(1))


def unquote(field: Column) -> Column:
    """A quoted field's content with doubled quotes read as one, and any text after it; others unchanged."""
    content = F.regexp_replace(F.regexp_extract(field, f'^"({QUOTED})', 1), '""', '"')
    return F.when(field.startswith('"'), F.concat(content, F.regexp_extract(field, f'(?s)^"{QUOTED}"(.*)\\z', 1))).otherwise(field)


def parse_record(text) -> Column:
    """Fields of one record text, unquoted.

    Records without any double quote (nearly all) are split with a plain
    comma split; only quoted records pay for the quote-aware expression.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.instr(c, '"') > 0, F.transform(split_fields(c), unquote)).otherwise(F.split(c, ",", -1))


def _scan(effects: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``was_0`` and ``was_1``: the state before each row if the state before its group is 0 or 1.

    ``to_0`` and ``to_1`` are the states after the row for either state before it.
    The last row that forces a state decides, and rows since then that swap it.
    """
    group = Window.partitionBy(*keys).orderBy(order)
    swaps = F.when((F.col("to_0") == 1) & (F.col("to_1") == 0), 1).otherwise(0)
    rows = effects.withColumn("_swaps", F.sum(swaps).over(group.rowsBetween(Window.unboundedPreceding, 0)))
    forced = F.when(F.col("to_0") == F.col("to_1"), F.struct(F.col("to_0").alias("state"), F.col("_swaps").alias("swaps")))
    rows = rows.withColumn("_forced", F.last(forced, ignorenulls=True).over(group.rowsBetween(Window.unboundedPreceding, -1)))
    before = F.col("_swaps") - swaps

    def state(start: int) -> Column:
        return ((F.coalesce(F.col("_forced.state"), F.lit(start)) + before - F.coalesce(F.col("_forced.swaps"), F.lit(0))) % 2).cast("int")

    return rows.withColumn("was_0", state(0)).withColumn("was_1", state(1)).drop("_swaps", "_forced")


def spanning_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """First and last line of every record that spans lines: ``file_name``, ``start``, ``end``.

    ``end`` is null if a quoted field is never closed: the rest of the file is one record.
    """
    text = F.col("text")
    effects = (lines.where(F.instr("text", '"') > 0)
               .select("file_name", "line_no", F.floor((F.col("line_no") - 1) / block_lines).alias("_b"),
                       text.rlike(OPENS).cast("int").alias("to_0"), text.rlike(STAYS_OPEN).cast("int").alias("to_1")))
    scanned = _scan(effects, ["file_name", "_b"], "line_no")
    after = [F.when(F.col(was) == 1, F.col("to_1")).otherwise(F.col("to_0")) for was in ("was_0", "was_1")]
    blocks = scanned.groupBy("file_name", "_b").agg(F.max_by(after[0], "line_no").alias("to_0"), F.max_by(after[1], "line_no").alias("to_1"))
    blocks = _scan(blocks, ["file_name"], "_b").select("file_name", "_b", F.col("was_0").alias("_carry"))
    was = F.when(F.col("_carry") == 1, F.col("was_1")).otherwise(F.col("was_0"))
    now = F.when(F.col("was") == 1, F.col("to_1")).otherwise(F.col("to_0"))
    turns = scanned.join(blocks, ["file_name", "_b"]).withColumn("was", was).withColumn("now", now).where(F.col("was") != F.col("now"))
    following = F.lead("line_no").over(Window.partitionBy("file_name").orderBy("line_no"))
    return turns.withColumn("end", following).where(F.col("now") == 1).select("file_name", F.col("line_no").alias("start"), "end")


# A row (a file name and two line numbers) takes about 100 bytes.
MAX_BROADCAST_LINES = 500_000
GLUED_LINES = 50_000


def assemble_records(feed_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Glue physical lines into CSV records.

    Output: ``file_name``, ``line_no`` (first physical line of the record) and
    ``text`` (its lines joined by newlines, carriage returns removed). Lines of
    records that span lines are looked up first. They are few as a rule, and then
    they are broadcast, so that no other line is shuffled.
    """
    checkpoint_root(feed_lines.sparkSession)
    lines = clean_lines(feed_lines).select("file_name", "line_no", "text")
    spans = spanning_records(lines, block_lines)
    last = feed_lines.groupBy("file_name").agg(F.max("line_no").alias("_last"))
    parts = (spans.join(last, "file_name")
             .select("file_name", F.col("start").alias("_rec"),
                     F.explode(F.sequence("start", F.coalesce("end", "_last"))).alias("line_no")).checkpoint())
    n_parts = parts.count()
    if n_parts <= MAX_BROADCAST_LINES:
        parts = F.broadcast(parts)
    placed = lines.join(parts, ["file_name", "line_no"], "left")
    single = placed.where(F.col("_rec").isNull()).select("file_name", "line_no", "text")
    # Few lines go to few tasks, or a written result would get many tiny files beside its large ones.
    glued = (placed.where(F.col("_rec").isNotNull()).repartition(1 + n_parts // GLUED_LINES, "file_name", "_rec").groupBy("file_name", "_rec")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
             .select("file_name", F.col("_rec").alias("line_no"),
                     F.concat_ws("\n", F.transform("_parts", lambda p: p["text"])).alias("text")))
    return single.unionByName(glued)


# Header rows are short text; 20,000 of them stay well under the broadcast budget.
MAX_BROADCAST_FILES = 20_000


def file_headers(feed_lines: DataFrame) -> DataFrame:
    """Line 1 of every file, raw and split into column names (one row per file).

    Read straight from the lines with a pushed-down ``line_no = 1`` filter.
    """
    first = clean_lines(feed_lines.where(F.col("line_no") == 1))
    return first.select("file_name", F.col("text").alias("header_text"), parse_record("text").alias("header"))


def with_headers(records: DataFrame, headers: DataFrame, feed_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Attach each file's header to its records.

    Joining on the file name alone would send a whole file to one task. The header
    table (one row per file) is broadcast if its row count allows it; otherwise
    each block of ``block_lines`` lines gets a copy of its file's header, so that
    the blocks of a large file are joined in as many tasks.
    """
    if headers.count() <= MAX_BROADCAST_FILES:
        return records.join(F.broadcast(headers), "file_name", "left")
    block = F.floor(F.col("line_no") / block_lines).alias("_block")
    blocks = feed_lines.select("file_name", block).distinct().join(headers, "file_name")
    return records.select("*", block).join(blocks, ["file_name", "_block"], "left").drop("_block")


def classified_records(feed_lines: DataFrame) -> DataFrame:
    """Every record with its file's header and a ``kind``.

    ``kind`` is 'header' (line 1), 'blank', 'header_repeat', 'good' (field
    count equals the header's) or 'ragged'. Columns: file_name, line_no, text,
    fields, header, n_fields, n_expected, kind.
    """
    records = assemble_records(feed_lines)
    r = with_headers(records, file_headers(feed_lines), feed_lines).withColumn("fields", parse_record("text"))
    n_fields, n_expected = F.size("fields"), F.size("header")
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(F.col("text") == "", "blank")
            .when(F.col("text") == F.col("header_text"), "header_repeat")
            .when(n_fields == n_expected, "good")
            .otherwise("ragged"))
    return r.select("file_name", "line_no", "text", "fields", "header",
                    n_fields.cast("int").alias("n_fields"), n_expected.cast("int").alias("n_expected"),
                    kind.alias("kind"))


def record_fields(classified: DataFrame) -> DataFrame:
    """One row per field of each good record: file_name, line_no, column_name, value."""
    good = classified.where(F.col("kind") == "good")
    z = F.explode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value")))
    return good.select("file_name", "line_no", z.alias("_f")).select(
        "file_name", "line_no", F.col("_f.column_name").alias("column_name"), F.col("_f.value").alias("value"))


def missing_to_null(value) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.when(~c.isin(MISSING_TOKENS), c)
