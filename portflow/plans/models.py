"""Models over the monthly series: forecasts, nowcasts, level shifts, anomaly scores, port profiles, code crosswalk.

All are built from per-series or per-port aggregates, so the raw table is
read once and reduced before any model work. Fitting is done with aggregates
(least squares, medians for robust baselines), with pandas on one series of
months at a time, or with Spark ML, never by collecting a series to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.dates import month_from_index, month_index, utc_date, utc_micros
from portflow.functions.text import nfc
from portflow.operators.geo import nearest, within_radius
from portflow.operators.series import monthly_totals, value_months_back
from portflow.plans.geo import crossing_sites, port_sites
from portflow.plans.history import merge_latest, traffic_vintages
from portflow.plans.tonnage import latest_reports
from portflow.plans.traffic import MEASURES
from portflow.session import checkpoint_root, read_table

SERIES = ["port_code", "measure"]


def _crossings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crossing_counts")


def current_totals(crossings: DataFrame, keys: tuple[str, ...] = ("port_code", "measure")) -> DataFrame:
    """Monthly totals of the current state: revisions replace what they revise, and spellings of a measure are one.

    Rows with NULL in ``keys``, value or month are left out.
    """
    current = merge_latest(None, crossings).withColumn("measure", F.lower(F.trim("measure")))
    return monthly_totals(current, keys, (*keys, "value"))


# ---------------------------------------------------------------- forecast

def forecast_series(totals: DataFrame, horizon: int = 3, trend_months: int = 36, level_months: int = 12,
                    keys: list[str] = SERIES, first_month: Column | None = None) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month`` on for every series.

    ``first_month`` is a date that is the same for all rows of a series; without
    it, forecasts start after the latest month of ``totals``. Counts without their
    season (a calendar month's mean over the series' mean) get a least-squares
    trend over the last ``trend_months`` calendar months and a level from the last
    ``level_months``. The forecast is (level + slope * months ahead) * season, at
    least zero; the trend is carried on for two years at most. NULL keys form
    series of their own. A series' window holds one row per reported month.
    """
    series, season = Window.partitionBy(*keys), Window.partitionBy(*keys, F.month("month_year"))
    if first_month is None:
        newest = totals.agg(F.max("month_year").alias("m"))
        first_month = F.add_months(newest.scalar(), 1)
    mean = F.avg("total_count").over(series)
    t = totals.withColumn("x", month_index("month_year").cast("double")).withColumn("_first", month_index(first_month))
    t = t.withColumn("seasonal", F.when(mean > 0, F.avg("total_count").over(season) / mean).otherwise(F.lit(1.0)))
    t = t.withColumn("y", F.when(F.col("seasonal") > 0, F.col("total_count") / F.col("seasonal")).otherwise(F.col("total_count").cast("double")))
    t = t.withColumn("last_x", F.max("x").over(series))
    recent = F.col("x") > F.col("last_x") - trend_months
    newest = F.col("x") > F.col("last_x") - level_months
    fit = t.groupBy(*keys).agg(
        F.coalesce(F.regr_slope(F.when(recent, F.col("y")), F.when(recent, F.col("x"))), F.lit(0.0)).alias("slope"),
        F.avg(F.when(newest, F.col("y"))).alias("level"), F.avg(F.when(newest, F.col("x"))).alias("_level_x"),
        F.map_from_entries(F.collect_set(F.struct(F.month("month_year"), "seasonal"))).alias("_seasons"),
        F.count("y").cast("int").alias("n_history"), F.max("month_year").alias("last_month"), F.first("_first").alias("_first"))
    ahead = fit.withColumn("_idx", F.explode(F.sequence(F.col("_first"), F.col("_first") + horizon - 1)))
    ahead = ahead.withColumn("month_year", month_from_index("_idx"))
    seasonal = F.coalesce(F.try_element_at("_seasons", F.month("month_year")), F.lit(1.0))
    base = F.col("level") + F.col("slope") * F.least(F.col("_idx") - F.col("_level_x"), F.lit(24.0))
    return ahead.select(*keys, "month_year", (F.col("_idx") - F.col("_first") + 1).alias("h"),
                        F.greatest(F.lit(0.0), base * seasonal).alias("forecast"),
                        "level", "slope", seasonal.alias("seasonal"), "n_history", "last_month")


def traffic_forecast(spark: SparkSession, root: str, horizon: int = 3, ended_after: int = 12) -> DataFrame:
    """The three months after the data's last one, per port and measure, from the current state's whole history.

    A series without a count in the ``ended_after`` months before has ended and gets no forecast.
    """
    forecast = forecast_series(current_totals(_crossings(spark, root)), horizon)
    return forecast.where(month_index("month_year") - F.col("h") - month_index("last_month") < ended_after)


def border_measure_forecast_accuracy(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Error of the traffic forecast per border and measure, each quarter of ``year`` held out in turn.

    ``naive_error`` is that of repeating the count of 12 months earlier.
    """
    checkpoint_root(spark)
    keys = ["border", "port_code", "measure"]
    totals = current_totals(_crossings(spark, root), tuple(keys)).checkpoint()
    quarters = F.explode(F.array(*[F.make_date(F.lit(year), F.lit(m), F.lit(1)) for m in (1, 4, 7, 10)]))
    history = totals.withColumn("quarter_start", quarters).where(F.col("month_year") < F.col("quarter_start"))
    forecast = forecast_series(history, keys=[*keys, "quarter_start"], first_month=F.col("quarter_start"))
    before = value_months_back("total_count", 12, keys)
    held_out = totals.withColumn("naive", F.coalesce(before, F.lit(0))).where(F.year("month_year") == year)
    scored = held_out.join(forecast.select(*keys, "month_year", "quarter_start", "forecast"), [*keys, "month_year"])
    out = scored.groupBy("border", F.col("measure").alias("cargo_type"), "quarter_start").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sum("total_count").alias("actual_count"),
        F.sum(F.abs(F.col("forecast") - F.col("total_count"))).alias("abs_error"),
        F.sum(F.abs(F.col("naive") - F.col("total_count"))).alias("naive_error"))
    return out.withColumn("error_share", F.when(F.col("actual_count") != 0, F.col("abs_error") / F.col("actual_count")))


def nowcast_recent_months(spark: SparkSession, root: str, cutoff: str = "2026-01-01T00:00:00", year: int = 2025) -> DataFrame:
    """Final totals to expect for the months of ``year`` from what had arrived before ``cutoff`` (UTC).

    For every lateness, the months that were already older tell by which factor
    totals grow in the next month of waiting; a recent month's total is multiplied
    by the factors still ahead of it. The table of totals by month, measure and
    lateness has a size set by the calendar and not by the number of records.
    """
    end = F.timestamp_micros(F.lit(utc_micros(cutoff)))
    measure = F.lower(F.trim("measure"))
    arrived = _crossings(spark, root).where((F.col("received_at") < end) & F.col("measure").isNotNull())
    checkpoint_root(spark)
    known = traffic_vintages(arrived, measure).checkpoint()
    age = month_index(utc_date(F.timestamp_micros(F.lit(utc_micros(cutoff) - 1)))) - month_index("month_year")
    following = F.lead("lateness").over(Window.partitionBy("month_year", "cargo_type").orderBy("lateness"))
    total = F.coalesce("total_count", F.lit(0))
    waited = (known.withColumn("_next", F.coalesce(following, age + 1)).withColumn("_total", total)
              .withColumn("_next_total", F.coalesce(F.lead("_total").over(Window.partitionBy("month_year", "cargo_type").orderBy("lateness")), "_total"))
              .withColumn("at", F.explode(F.sequence("lateness", F.greatest(F.col("lateness"), F.col("_next") - 1))))
              .where(F.col("at") < age)
              .withColumn("_later", F.when(F.col("at") == F.col("_next") - 1, F.col("_next_total")).otherwise(F.col("_total"))))
    growth = waited.groupBy("cargo_type", "at").agg(F.sum("_total").alias("_a"), F.sum("_later").alias("_b"))
    ahead = Window.partitionBy("cargo_type").orderBy(F.desc("at"))
    growth = growth.select("cargo_type", "at", F.exp(F.sum(
        F.when((F.col("_a") > 0) & (F.col("_b") > 0), F.log(F.col("_b") / F.col("_a"))).otherwise(F.lit(0.0))).over(ahead)).alias("_factor"))
    now = (known.where((F.year("month_year") == year)).groupBy("month_year", "cargo_type")
           .agg(F.max_by("total_count", "lateness").alias("reported_count"), F.max_by("n_known", "lateness").alias("_n"))
           .where(F.col("_n") > 0).withColumn("at", age))
    return now.join(growth, ["cargo_type", "at"], "left").select(
        "month_year", "cargo_type", "reported_count", (F.col("reported_count") * F.coalesce("_factor", F.lit(1.0))).alias("estimated_count"))


# ---------------------------------------------------------------- levels

def steady_periods(counts: np.ndarray, shortest: int = 12) -> list[int]:
    """Where the periods of a steady level start, for one series' counts in time order."""
    return steady_periods_of([counts], shortest)[0]


def steady_periods_of(series: list[np.ndarray], shortest: int = 12) -> list[list[int]]:
    """``steady_periods`` of several series, worked out side by side.

    Works on logarithms, with odd months and seasonal peaks drawn towards the
    median of the year around them. Cuts are those with the least squared error plus a charge per
    period, which grows with the series' noise; a period has ``shortest`` months
    at least. Series are columns; a shorter one ends in NaN, which no earlier month depends on.
    """
    sizes = np.array([len(counts) for counts in series])
    n = sizes.max()
    if n < 2 * shortest:
        return [[0] for _ in series]
    y = np.full((n, len(series)), np.nan)
    for i, counts in enumerate(series):
        y[:len(counts), i] = np.log(np.maximum(counts.astype(float), 0.5))
    smooth = pd.DataFrame(y).rolling(shortest + 1, center=True, min_periods=1).median().to_numpy()
    noise = np.maximum(0.05, 1.4826 * np.nanmedian(np.abs(y - smooth), axis=0))
    y = np.clip(y, smooth - 2 * noise, smooth + 2 * noise)
    zero = np.zeros((1, len(series)))
    sums, squares = np.concatenate([zero, np.cumsum(y, axis=0)]), np.concatenate([zero, np.cumsum(y * y, axis=0)])
    charge = 12 * noise ** 2 * np.log(np.maximum(sizes, 1))
    best, start = np.full((n + 1, len(series)), np.inf), np.zeros((n + 1, len(series)), int)
    best[0] = -charge
    lengths, column = np.arange(n, 0, -1)[:, None], np.arange(len(series))
    for end in range(shortest, n + 1):
        k = end - shortest + 1  # a period that ends here starts at one of the first k months
        cost = best[:k] + charge + squares[end] - squares[:k] - (sums[end] - sums[:k]) ** 2 / lengths[n - end:n - end + k]
        start[end] = np.argmin(cost, axis=0)
        best[end] = cost[start[end], column]
    found = []
    for i, size in enumerate(sizes):
        cuts = [int(start[size, i]) if size >= 2 * shortest else 0]
        while cuts[0]:
            cuts.insert(0, int(start[cuts[0], i]))
        found.append(cuts)
    return found


SERIES_AT_ONCE = 64


def period_starts(counts: pd.Series) -> pd.Series:
    """Positions at which the steady periods of each series start."""
    series = list(counts)
    return pd.Series([starts for i in range(0, len(series), SERIES_AT_ONCE)
                      for starts in steady_periods_of(series[i:i + SERIES_AT_ONCE])], dtype=object)


def traffic_level_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods of a steady level per port and measure; a new one starts where traffic shifted lastingly.

    A series is one row with an array of its months, so that Python takes many series at a time.
    """
    totals = current_totals(_crossings(spark, root))
    series = totals.groupBy("port_code", "measure").agg(F.array_sort(F.collect_list(F.struct("month_year", "total_count"))).alias("months"))
    starts = series.withColumn("starts", F.pandas_udf(period_starts, "array<int>")("months.total_count"))
    periods = starts.select("port_code", "measure", "months", "starts", F.posexplode("starts").alias("_i", "_start"))
    end = F.coalesce(F.get("starts", F.col("_i") + 1), F.size("months"))
    periods = periods.select("port_code", "measure", F.slice("months", F.col("_start") + 1, end - F.col("_start")).alias("p"))
    total = F.aggregate("p.total_count", F.lit(0).cast("long"), lambda a, b: a + b)
    return periods.select("port_code", F.col("measure").alias("cargo_type"), F.element_at("p", 1)["month_year"].alias("valid_from"),
                          F.element_at("p", -1)["month_year"].alias("valid_to"), F.size("p").alias("n_months"), (total / F.size("p")).alias("mean_count"))


# ---------------------------------------------------------------- anomalies

def anomaly_scores(totals: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each month against the series' seasonal median with a robust z-score.

    expected = median of the same calendar month across the series' years;
    the residual's scale is 1.4826 * the series' median absolute residual
    (1.2533 * the mean absolute residual when that median is zero).
    """
    t = totals.withColumn("moy", F.month("month_year"))
    t = t.withColumn("expected_count", F.median("total_count").over(Window.partitionBy(*SERIES, "moy")).cast("double"))
    t = t.withColumn("residual", F.col("total_count") - F.col("expected_count"))
    w = Window.partitionBy(*SERIES)
    mad = 1.4826 * F.median(F.abs("residual")).over(w)
    # When over half the residuals are zero the MAD is 0; fall back to the mean absolute deviation.
    mean_ad = 1.2533 * F.avg(F.abs("residual")).over(w)
    t = t.withColumn("scale", F.when(mad > 0, mad).otherwise(mean_ad).cast("double"))
    score = F.when(F.col("scale") > 0, F.col("residual") / F.col("scale"))
    return t.select(*SERIES, "month_year", "total_count", "expected_count", score.alias("score"),
                    F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"))


def traffic_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Every port, measure and month of the current state with its expected count and anomaly score."""
    return anomaly_scores(current_totals(_crossings(spark, root)))


# ---------------------------------------------------------------- port profiles

def port_features(crossings: DataFrame) -> DataFrame:
    """Per port code: measure shares, log size and seasonal variation."""
    totals = monthly_totals(crossings)
    m = F.lower(F.trim("measure"))
    keys = [x.lower() for x in MEASURES]
    mix = totals.withColumn("_m", m).groupBy("port_code").agg(
        F.sum("total_count").alias("_all"), F.countDistinct("month_year").alias("n_months"),
        *[F.sum(F.when(F.col("_m") == k, F.col("total_count"))).alias(k.replace(" ", "_")) for k in keys])
    cols = [k.replace(" ", "_") for k in keys]
    mix = mix.select("port_code", "n_months", "_all",
                     *[F.coalesce(F.when(F.col("_all") > 0, F.col(c) / F.col("_all")), F.lit(0.0)).alias(f"share_{c}")
                       for c in cols])
    per_port_month = totals.groupBy("port_code", "month_year").agg(F.sum("total_count").alias("_t"))
    moy = per_port_month.groupBy("port_code", F.month("month_year").alias("moy")).agg(F.avg("_t").alias("_a"))
    season = moy.groupBy("port_code").agg(
        F.coalesce(F.when(F.avg("_a") > 0, F.stddev_pop("_a") / F.avg("_a")), F.lit(0.0)).alias("seasonality"))
    out = mix.join(season, "port_code", "left")
    size = F.log10(F.lit(1.0) + F.greatest(F.lit(0.0), F.col("_all") / F.greatest(F.col("n_months"), F.lit(1))))
    return out.withColumn("log_monthly_size", size).drop("_all")


def cluster_ports(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means over standardised port features (Spark ML, distributed)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    inputs = [c for c in features.columns if c.startswith("share_")] + ["log_monthly_size", "seasonality"]
    df = features.fillna(0.0, subset=inputs)
    n = df.count()
    k = max(1, min(k, n))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipe.fit(df)
    return model.transform(df).drop("_raw", "_features")


def port_profile_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Ports clustered by measure mix, size and seasonality into traffic profiles."""
    checkpoint_root(spark)
    feats = port_features(_crossings(spark, root).where(F.col("port_code").isNotNull())).checkpoint()  # one row per port, read by every fitting step
    clustered = cluster_ports(feats, k)
    share_cols = [c for c in feats.columns if c.startswith("share_")]
    dominant = F.greatest(*[F.struct(F.col(c).alias("share"), F.lit(c[len("share_"):]).alias("measure"))
                            for c in share_cols])
    return clustered.select("port_code", F.col("cluster").cast("int").alias("cluster"),
                            F.col("n_months").cast("int").alias("n_months"), "log_monthly_size", "seasonality",
                            dominant.getField("measure").alias("dominant_measure"))


# ---------------------------------------------------------------- code crosswalk

NAME_STOPWORDS = ["port", "of", "the"]


def name_tokens(name) -> F.Column:
    """Lower-cased word tokens of a name, without a trailing ', XX' region code or stopwords."""
    c = F.col(name) if isinstance(name, str) else name
    text = F.lower(F.regexp_replace(nfc(c), ",\\s*[A-Za-z]{2}\\s*$", ""))
    words = F.split(F.regexp_replace(text, "[^\\p{L}\\p{N}]+", " "), " ")
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) > 0) & ~w.isin(NAME_STOPWORDS)))


def code_crosswalk(crossings: DataFrame, ports: DataFrame, radius_km: float = 100.0,
                   name_weight: float = 0.6, distance_scale_km: float = 25.0) -> DataFrame:
    """Best principal port for each crossing code by name tokens and distance.

    Candidates are every port within ``radius_km`` of one of the code's sites
    (grid search) plus each site's exact nearest port, so a code far from all
    ports still gets its closest candidate. Score = name_weight * token
    Jaccard + (1 - name_weight) * exp(-distance / distance_scale_km).
    """
    spelled = (crossings.where(F.col("port_code").isNotNull() & F.col("port_name").isNotNull())
               .groupBy("port_code", "port_name").agg(F.count(F.lit(1)).alias("_n")))
    best_name = F.min(F.struct((-F.col("_n")).alias("k"), F.col("port_name").alias("name"))).getField("name")
    # Names are split once a port, not once a pair.
    names = spelled.groupBy("port_code").agg(best_name.alias("crossing_name")).withColumn("_a", name_tokens("crossing_name"))
    sites = crossing_sites(crossings)
    psites = port_sites(ports)
    near = within_radius(sites, psites, radius_km).select("port_code", "port", "distance_km")
    closest = (nearest(sites, psites, ["port_code", "latitude", "longitude"], "port")
               .select("port_code", F.col("nearest").alias("port"), "distance_km"))
    cands = (near.unionByName(closest).groupBy("port_code", "port")
             .agg(F.min("distance_km").alias("distance_km")))
    port_names = latest_reports(ports).select("port", F.col("port_name").alias("principal_name")).withColumn("_b", name_tokens("principal_name"))
    c = cands.join(names, "port_code", "left").join(port_names, "port", "left")
    union = F.size(F.array_union("_a", "_b"))
    jaccard = F.when(union > 0, F.size(F.array_intersect("_a", "_b")) / union).otherwise(F.lit(0.0))
    c = c.withColumn("name_similarity", F.coalesce(jaccard, F.lit(0.0)).cast("double"))
    c = c.withColumn("score", name_weight * F.col("name_similarity")
                     + (1 - name_weight) * F.exp(-F.col("distance_km") / distance_scale_km))
    best = c.groupBy("port_code").agg(F.max(F.struct("score", (-F.col("port")).alias("_neg"), "port",
                                                     "name_similarity", "distance_km", "crossing_name",
                                                     "principal_name")).alias("_b"))
    return best.select("port_code", F.col("_b.crossing_name").alias("crossing_name"),
                       F.col("_b.port").alias("principal_port"), F.col("_b.principal_name").alias("principal_name"),
                       F.col("_b.name_similarity").alias("name_similarity"),
                       F.col("_b.distance_km").alias("distance_km"), F.col("_b.score").alias("score"),
                       (F.col("_b.port") == F.col("port_code")).alias("same_code"))


def port_code_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Crossing port codes matched to principal port codes by name and location."""
    return code_crosswalk(_crossings(spark, root), read_table(spark, root, "port_trade"))

