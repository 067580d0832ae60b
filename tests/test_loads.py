from glob import glob

from pyspark.sql import functions as F

from portflow.plans import feeds
from portflow.plans.loads import RestartableCrossingsLoad
from tests.conftest import sf_dir


def test_restartable_load_resumes_without_loss_or_doubling(spark, scratch_dir):
    root = sf_dir("sf0.1")
    files = spark.read.parquet(f"{root}/feed_files.parquet")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    job = RestartableCrossingsLoad(spark, f"{scratch_dir}/store")
    assert job.run(files, lines, max_files=1) == 1
    pending = job.pending(files)
    assert pending
    # Simulate a run stopped midway through the next file: some of its rows are already stored.
    partial = (job.rows().limit(5).drop("file_name")
               .withColumn("file_name", F.lit(pending[0].file_name)))
    partial.write.mode("append").partitionBy("file_name").parquet(job.target)
    job.run(files, lines)
    assert job.pending(files) == []
    job.run(files, lines)  # nothing left: a repeated run changes nothing
    got = job.rows().select("file_name", "line_no", *[c for c in job.rows().columns
                                                      if c not in ("file_name", "line_no")])
    expected = feeds.ingest_crossings_feed(spark, root)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    report = {r.file_name: r.n_rows for r in job.report(files).collect()}
    counts = {r.file_name: r["count"] for r in expected.groupBy("file_name").count().collect()}
    assert report == counts


def test_a_loaded_file_is_not_scattered_over_small_ones(spark, scratch_dir):
    header = "Port Name,State,Port Code,Border,Date,Measure,Value,Latitude,Longitude,Point"
    made_up = [(f"crossings.{f}.csv", i + 1, header if i == 0 else f"Ash,Orrin,{i},Northern Border,Jan 2024,Trucks,{i},1.0,2.0,") for f in range(6) for i in range(41)]
    lines = spark.createDataFrame(made_up, "file_name string, line_no long, line string").repartition(8)
    job = RestartableCrossingsLoad(spark, f"{scratch_dir}/store")
    job.load_files(lines, [f"crossings.{f}.csv" for f in range(6)])
    assert job.rows().count() == 6 * 40
    assert len(glob(f"{job.target}/file_name=*/*.parquet")) == 6
