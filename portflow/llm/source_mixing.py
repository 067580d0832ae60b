"""Repetition of documents so that sources reach target shares of a training mix.

Each source has a mean repetition rate: its target number of documents divided
by its present number. Every document is repeated by a count drawn from the
Poisson distribution with that mean. The draw inverts the distribution function
at a hash of the document, so it needs no coordination between tasks, and a
task that runs again after a failure draws the same counts. The repeated
documents are then dealt to partitions and ordered within them by another hash,
which shuffles the whole mix.

Only column expressions are used, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SOURCES = 10_000
_SALTS = 32


def _uniform(*parts: Column | str) -> Column:
    """A number in (0, 1) that depends on nothing but the given values."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, far enough into the tail for 53-bit draws."""
    last = F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int")
    # Log probabilities, since exp(-mean) alone underflows for large means.
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(mean) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(acc["all"], F.array(total)).alias("all"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["all"]))


def tempered_weights(docs: DataFrame, source_column: str = "source", power: float = 0.5) -> DataFrame:
    """A target weight per source: its number of documents to ``power``. 1 keeps the shares, 0 makes them equal."""
    return docs.groupBy(F.col(source_column).alias("source")).agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, source_column: str = "source", size: int | None = None,
                seed: int = 0) -> DataFrame:
    """Repeat or thin the rows of ``docs`` so that sources have the shares that ``weights`` gives them, and shuffle.

    ``weights`` has the columns ``source`` (null matches rows without a source)
    and ``weight``; weights need not add up to one. The mix has ``size`` rows on
    average, by default as many as ``docs``. The result has the columns of
    ``docs`` in their order; repeats of a row are equal to it. Sources that
    ``weights`` lacks, or gives null, zero or less, are left out, and weights of
    sources without rows don't count. Equal rows are repeated equally often.
    """
    spark = docs.sparkSession
    # Everything of the caller's lies inside one struct, so no column name can clash.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(source_column).alias("source"))
    counts = docs.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
    present = (counts.alias("c").join(wanted.alias("w"), F.col("c.source").eqNullSafe(F.col("w.source")), "left")
               .select("c.source", "n", "weight").persist())
    total = present.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.sum("weight").alias("weight")).first()
    per_weight = (total.rows if size is None else size) / (total.weight or 1.0)
    rates = present.where("weight is not null").select("source", _distribution(F.lit(per_weight) * F.col("weight") / F.col("n")).alias("below"))
    if rates.count() <= BROADCAST_SOURCES:
        matched = rows.alias("d").join(F.broadcast(rates.alias("r")), F.col("d.source").eqNullSafe(F.col("r.source")))
    else:
        # Each source's rate stands in several partitions, so a source with a third of all rows doesn't meet in one.
        salted = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        matched = (rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(_SALTS)).cast("int")).alias("d")
                   .join(salted.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.salt") == F.col("r.salt"))))
    draw = _uniform(F.lit(seed), F.col("row"))
    times = F.size(F.filter("below", lambda p: p <= F.col("draw")))
    repeated = (matched.select("row", "below", draw.alias("draw")).select("row", times.alias("times")).where("times > 0")
                .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
                .select("row", F.xxhash64(F.lit(seed + 1), "row", "copy").alias("place")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return repeated.repartition(partitions, "place").sortWithinPartitions("place").select("row.*")
