import pytest
from pyspark.sql import functions as F

from portflow.sources.compaction import PartitionedFolder

SCHEMA = "id long, noise string, year int, month int"
TARGET = 200_000


@pytest.fixture
def folder(spark, scratch_dir):
    """Made-up rows in many small files: a small month, a large one and one without a date."""
    rows = spark.range(0, 60_000, 1, 6).select("id", F.sha2(F.col("id").cast("string"), 256).alias("noise"))
    year = F.when(F.col("id") % 60 > 3, 2024).when(F.col("id") % 60 > 1, 2025)
    rows = rows.withColumn("year", year).withColumn("month", F.when(year.isNotNull(), 7)).persist()
    for _ in range(2):  # every row twice
        rows.write.mode("append").partitionBy("year", "month").parquet(f"{scratch_dir}/export")
    return PartitionedFolder(spark, f"{scratch_dir}/export", spark.createDataFrame([], SCHEMA).schema, ["year", "month"])


def _content(folder):
    return tuple(folder.read().agg(F.count("*"), F.sum("id"), F.sum(F.xxhash64("id", "noise", "year", "month") % 1_000_003)).first())


def _sizes(folder):
    found = {}
    for r in folder.files().collect():
        found.setdefault(r.year, []).append(r.length)
    return found


def test_files_get_the_target_size(folder):
    before = _content(folder)
    assert folder.compact(TARGET) == 3 and _content(folder) == before
    sizes = _sizes(folder)
    assert len(sizes[None]) == len(sizes[2025]) == 1 and len(sizes[2024]) > 10
    assert all(TARGET / 2 <= s <= TARGET * 1.5 for s in sizes[2024])
    assert folder.compact(TARGET) == 0


@pytest.mark.parametrize("replaced_first", [False, True])
def test_a_stopped_run_loses_nothing(spark, folder, monkeypatch, replaced_first):
    before = _content(folder)

    def stop(self):
        if replaced_first:  # one month is gone from the folder when the run stops
            rows = folder.spark.read.schema(folder.schema).parquet(folder.path).where("year = 2025").limit(1)
            rows.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(folder.path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedFolder, "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            folder.compact(TARGET)
    assert folder.interrupted() and _content(folder) == before
    folder.compact(TARGET)
    assert not folder.interrupted() and _content(folder) == before and len(_sizes(folder)[2025]) == 1
