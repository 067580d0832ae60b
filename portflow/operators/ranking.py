"""Dense ranking within groups that may be few and large.

A window partitioned by a low-cardinality column (a report year, say) sorts
each whole group in one task. Here each group's values are first cut into
value ranges at approximate quantiles (equal values always fall in the same
range), rows are dense-ranked inside each (group, range) in parallel, and each
range's offset is the number of distinct values in the ranges above it, taken
from a small table with one row per (group, range). The result is exact; the
quantiles only balance the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, groups: Sequence[str], value: str, alias: str = "rank",
                    n_ranges: int = 64, relative_error: float = 0.001) -> DataFrame:
    """Add ``alias``: 1 + the number of distinct greater ``value`` within the same ``groups``.

    Rows with NULL ``value`` get NULL.
    """
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(q for q in df.approxQuantile(value, probs, relative_error) if q is not None))
    if cuts:
        edges = F.array(*[F.lit(float(c)) for c in cuts])
        # Range index = number of cut points not above the value (0 .. len(cuts)).
        rng = F.size(F.filter(edges, lambda e: e <= F.col(value).cast("double")))
    else:
        rng = F.lit(0)
    d = df.withColumn("_rng", rng.cast("int"))
    within = Window.partitionBy(*groups, "_rng").orderBy(F.desc(value))
    d = d.withColumn("_r", F.dense_rank().over(within))
    per_range = (d.where(F.col(value).isNotNull()).groupBy(*groups, "_rng")
                 .agg(F.countDistinct(value).alias("_nd")))
    higher = Window.partitionBy(*groups).orderBy(F.desc("_rng")).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, "_rng"]
    offsets = per_range.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                               F.coalesce(F.sum("_nd").over(higher), F.lit(0)).alias("_off"))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    out = d.join(offsets, cond, "left")
    ranked = F.when(F.col(value).isNotNull(), F.col("_off") + F.col("_r"))
    return out.select(*df.columns, ranked.cast("int").alias(alias))
