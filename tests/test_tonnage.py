import pytest

from portflow.plans import reference_sql, tonnage
from tests.conftest import sf_dir
from tests.oracle import assert_same_bag

NAMES = [
    "latest_port_trade", "port_type_tonnage_summary", "trade_balance_by_port",
    "state_import_exposure", "tonnage_change_by_year", "port_rank_by_tonnage",
    "exposed_border_port_trends", "trucks_per_kiloton", "top_ports_by_foreign_tonnage",
    "import_exposure_rank", "share_band_distribution",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_tonnage_matches_sql(spark, name, data):
    root = sf_dir(data)
    assert_same_bag(getattr(tonnage, name)(spark, root), reference_sql(name), root)


def test_dense_rank_matches_window_with_many_ties(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from portflow.operators.ranking import dense_rank_desc

    # Made-up values with heavy ties, NULLs and three groups.
    rows = [(g, i, (i * 37) % 101 if i % 13 else None) for g in range(3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, id int, v long")
    got = dense_rank_desc(df, ["g"], "v", "r", n_ranges=16)
    w = Window.partitionBy("g").orderBy(F.desc("v"))
    exp = df.withColumn("r", F.when(F.col("v").isNotNull(), F.dense_rank().over(w)).cast("int"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.select(*got.columns).collect()))
