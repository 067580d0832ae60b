"""Data-quality checks on the crossings and port report tables.

Checks are conditional counts inside a single aggregation, so each job reads
its input once. Checks that need Python (Unicode normal form) run on the
aggregated distinct values, never on the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portflow.functions.dates import is_month_text, month_index, parse_month, utc_date
from portflow.functions.text import nfc
from portflow.session import read_table, store_dir, unsorted_writes

TEXT_CAP = 4096
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]

CROSSING_COLUMNS = ["port_name", "state", "port_code", "border", "date", "measure",
                    "value", "latitude", "longitude", "received_at"]


def _crossings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crossing_counts")


def _blank_edged(c: str):
    return F.coalesce(F.col(c).startswith(" ") | F.col(c).endswith(" "), F.lit(False))


def crossing_reason():
    """First failing check of a crossings row, or NULL when it feeds monthly reporting."""
    return (F.when(F.col("port_code").isNull(), "null_port_code")
            .when(~is_month_text("date"), "bad_date")
            .when(F.col("value").isNull(), "null_value")
            .when(F.col("value") < 0, "negative_value"))


def split_bad_crossings(crossings: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write crossings tagged by outcome in one pass; return (quarantined, clean).

    The checked table is written once, partitioned by ``status``, so the two
    outputs cost a single scan of the input; each result reads back only its
    own partitions.
    """
    tagged = crossings.withColumn("reason", crossing_reason())
    tagged = tagged.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
    with unsorted_writes(crossings.sparkSession, 2):
        tagged.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/crossings_checked")
    back = _checked(crossings.sparkSession, out_dir, tagged.schema)
    return back.where(F.col("status") == "quarantined").drop("status"), clean_crossings(crossings.sparkSession, out_dir, crossings.schema)


def _checked(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out_dir}/crossings_checked")


def clean_crossings(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The stored clean table: rows that passed all checks, and those repaired since."""
    stored = _checked(spark, out_dir, StructType([*schema.fields, StructField("reason", StringType()), StructField("status", StringType())]))
    return stored.where(F.col("status").isin("clean", "repaired")).drop("reason", "status")


def checks_dir(spark: SparkSession, root: str) -> str:
    """Where the clean and the quarantined crossings of ``root`` are kept."""
    return store_dir(spark, "crossings_checks", root)


def quarantine_bad_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cannot feed monthly reporting, each with its first failing check."""
    quarantined, _ = split_bad_crossings(_crossings(spark, root), checks_dir(spark, root))
    return quarantined.select(*CROSSING_COLUMNS, "reason")


def other_month_text(date: Column, received_at: Column) -> Column:
    """A month written as ``2024-01``, ``January 2024`` or ``Jan 24`` in the form ``Jan 2024``; NULL for other text.

    A two-digit year is the latest one whose month isn't after the month (UTC) of ``received_at``.
    """
    text = F.lower(F.trim(date))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    word, year = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1).try_cast("int")
    named = F.array_position(names, word).cast("int")
    short = F.array_position(F.transform(names, lambda m: F.substring(m, 1, 3)), word).cast("int")
    numbered = F.substring(text, 6, 2).try_cast("int")
    last = month_index(utc_date(received_at))
    century = last - F.pmod(last - (year * 12 + short - 1), F.lit(1200))
    month = (F.when(text.rlike("^[0-9]{4}-(0[1-9]|1[0-2])\\z"), F.substring(text, 1, 4).try_cast("int") * 12 + numbered - 1)
             .when(text.rlike("^[a-z]+ [0-9]{4}\\z") & (named > 0), year * 12 + named - 1)
             .when(text.rlike("^[a-z]{3} [0-9]{2}\\z") & (short > 0), century))
    name = F.initcap(F.substring(F.element_at(names, (month % 12 + 1).cast("int")), 1, 3))
    return F.concat(name, F.lit(" "), F.lpad(F.floor(month / 12).cast("string"), 4, "0"))


def repair_quarantined(quarantined: DataFrame, clean: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Let quarantined rows count whose month is merely written in another form.

    Returns (repaired, remaining, clean): the repaired rows with their date as
    delivered in ``original_date``, those that stay in quarantine with their
    reason, and the clean table that ``split_bad_crossings`` stored in ``out_dir``,
    to which the repaired rows are added. They are a partition of their own there
    and are written anew from the whole quarantine, so a repeated run neither loses
    nor doubles rows.
    """
    date = other_month_text(F.col("date"), F.col("received_at"))
    fits = F.coalesce((F.col("reason") == "bad_date") & (F.col("value") >= 0) & date.isNotNull(), F.lit(False))
    rows = (quarantined.withColumn("repaired", fits)
            .withColumn("original_date", F.when(F.col("repaired"), F.col("date")))
            .withColumn("date", F.when(F.col("repaired"), date).otherwise(F.col("date"))))
    path = f"{out_dir}/crossings_repaired"
    with unsorted_writes(quarantined.sparkSession, 2):
        rows.write.mode("overwrite").partitionBy("repaired").parquet(path)
    back = quarantined.sparkSession.read.schema(rows.schema).parquet(path)
    repaired = back.where("repaired").drop("repaired", "reason")
    (repaired.select(*clean.columns, F.lit(None).cast("string").alias("reason"), F.lit("repaired").alias("status"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("status").parquet(f"{out_dir}/crossings_checked"))
    return (repaired, back.where("not repaired").drop("repaired", "original_date"),
            clean_crossings(quarantined.sparkSession, out_dir, clean.schema))


def repair_quarantined_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows that count again after their month was rewritten, with the date as delivered."""
    out_dir = checks_dir(spark, root)
    repaired, _, _ = repair_quarantined(*split_bad_crossings(_crossings(spark, root), out_dir), out_dir)
    return repaired.select(*CROSSING_COLUMNS[:5], "original_date", *CROSSING_COLUMNS[5:])


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together tell rows apart, NULLs included."""
    # A hash passes over NULLs, so which columns are NULL is hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_h{seed}") for seed in (1, 2)]


def crossing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many crossings rows break each data-quality rule.

    Most checks are plain counts over the rows. Exact repeats are rows beyond the
    number of distinct 128-bit fingerprints, so that a task keeps only these of its
    rows and no full row is shuffled. The NFC check runs on the distinct port names.
    """
    c = _crossings(spark, root)

    checks = {
        "null_port_code": F.col("port_code").isNull(),
        "null_port_name": F.col("port_name").isNull(),
        "null_state": F.col("state").isNull(),
        "null_value": F.col("value").isNull(),
        "bad_date": ~is_month_text("date"),
        "negative_value": F.coalesce(F.col("value") < 0, F.lit(False)),
        "zero_value": F.coalesce(F.col("value") == 0, F.lit(False)),
        "untrimmed_text": _blank_edged("port_name") | _blank_edged("measure") | _blank_edged("date"),
        "long_name": F.coalesce(F.char_length("port_name") > TEXT_CAP, F.lit(False)),
    }
    totals = c.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    distinct = c.select(*row_fingerprint(c.columns)).distinct().agg(F.count(F.lit(1)))
    names = c.where(F.col("port_name").isNotNull()).groupBy("port_name").agg(F.count(F.lit(1)).alias("_n"))
    non_nfc = (names.where(F.col("port_name") != nfc("port_name"))
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")))
    row = totals.withColumn("non_nfc_name", non_nfc.scalar()).withColumn("exact_repeat", F.col("_total") - distinct.scalar())
    order = list(checks) + ["non_nfc_name", "exact_repeat"]
    stacked = row.select(
        F.col("_total"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("n_rows")) for k in order])).alias("_c"))
    return stacked.select(
        F.col("_c.check").alias("check"), F.coalesce(F.col("_c.n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("_total") > 0, F.coalesce(F.col("_c.n_rows"), F.lit(0)).cast("double") / F.col("_total"))
        .alias("share"))


def duplicate_crossing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys delivered more than once, with the spread of their values."""
    c = _crossings(spark, root).withColumn("month_year", parse_month("date"))
    out = c.groupBy("port_code", "port_name", "month_year", "measure").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return out.where(F.col("n_rows") > 1)


PORT_PARTS = ["foreign", "domestic", "imports", "exports"]


def port_report_rules() -> dict:
    """Consistency rules of a port report, each a boolean column (NULL-safe)."""
    t = F.col("total")
    parts = [F.col(p) for p in PORT_PARTS]

    def any_of(conds):
        out = F.lit(False)
        for cond in conds:
            out = out | F.coalesce(cond, F.lit(False))
        return out

    return {
        "null_total": t.isNull(),
        "zero_total": F.coalesce(t == 0, F.lit(False)),
        "parts_mismatch": F.coalesce(F.col("foreign") + F.col("domestic") != t, F.lit(False)),
        "trade_mismatch": F.coalesce(F.col("imports") + F.col("exports") != F.col("foreign"), F.lit(False)),
        "negative_part": any_of([p < 0 for p in parts]),
        "part_above_total": F.coalesce(t > 0, F.lit(False)) & any_of([p > t for p in parts]),
        "null_component": any_of([p.isNull() for p in parts]),
    }


def validate_port_trade(spark: SparkSession, root: str) -> DataFrame:
    """Port reports breaking each tonnage consistency rule, counted per port and year."""
    p = read_table(spark, root, "port_trade")
    rules = port_report_rules()
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda x: x.isNotNull())
    exploded = p.select("port", "year", F.explode(broken).alias("rule"))
    return exploded.groupBy("port", "year", "rule").agg(F.count(F.lit(1)).alias("n_rows"))


def text_cap_report(df: DataFrame, table_name: str, cap: int = TEXT_CAP) -> DataFrame:
    """Per string column: values over ``cap`` code points, longest in code points and bytes."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in cols:
        aggs += [F.count(F.when(F.char_length(c) > cap, 1)).alias(f"{c}__n"),
                 F.max(F.char_length(c)).cast("int").alias(f"{c}__chars"),
                 F.max(F.octet_length(c)).cast("int").alias(f"{c}__bytes")]
    row = df.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("n_values"),
                 F.col(f"{c}__chars").alias("max_chars"), F.col(f"{c}__bytes").alias("max_bytes"))
        for c in cols])).alias("_c")).select("_c.*")
    return (stacked.where(F.col("n_values") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "n_values", "max_chars", "max_bytes"))


def text_cap_violations(spark: SparkSession, root: str) -> DataFrame:
    """String columns holding values longer than the 4,096-character staging limit."""
    return text_cap_report(_crossings(spark, root), "crossing_counts").unionByName(
        text_cap_report(read_table(spark, root, "port_trade"), "port_trade"))
