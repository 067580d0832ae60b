"""Compaction of partitioned Parquet folders into files of a target size.

Partitions that need it are first written anew in full, into a folder beside the
old one. A note then says that they are being put in place, and only then are
the old files replaced. If a run stops there, readers that heed the note take
these partitions from the new files, and the next run puts them in place again:
each step can be repeated, and no row is missing or doubled at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.session import read_if_present

TARGET_BYTES = 128 << 20
_NOTES = "step long, putting_in_place boolean"


class PartitionedFolder:
    """A Parquet folder partitioned by ``keys``, integer columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.fresh, self.notes = f"{self.path}_compacted", f"{self.path}_notes"

    def files(self, path: str | None = None) -> DataFrame:
        """The data files with their keys and ``length`` in bytes; their contents aren't read."""
        listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
                  .load(path or self.path).select("path", "length"))
        return listed.select("path", "length", *[F.regexp_extract("path", f"/{k}=([^/]*)/", 1).try_cast("int").alias(k) for k in self.keys])

    def _same(self, other: DataFrame, row: DataFrame) -> Column:
        return reduce(Column.__and__, [row[k].eqNullSafe(other[k]) for k in self.keys])

    def _notes(self) -> list:
        notes = read_if_present(self.spark, self.notes, _NOTES, "json")
        return [] if notes is None else notes.orderBy("step").collect()

    def _note(self, putting_in_place: bool) -> None:
        note = self.spark.createDataFrame([(len(self._notes()) + 1, putting_in_place)], _NOTES)
        note.coalesce(1).write.mode("append").json(self.notes)

    def interrupted(self) -> bool:
        """Whether a run stopped while it put new files in place."""
        notes = self._notes()
        return bool(notes) and notes[-1].putting_in_place

    def read(self) -> DataFrame:
        """All rows, also after a run that stopped."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        if not self.interrupted():
            return rows
        fresh = self.spark.read.schema(self.schema).parquet(self.fresh)
        replaced = fresh.select(*self.keys).distinct()
        return rows.join(replaced, self._same(replaced, rows), "left_anti").unionByName(fresh)

    def _write(self, rows: DataFrame, file_number: Column, n_files: int, path: str) -> None:
        """Write ``rows`` so that each number from 0 to ``n_files`` - 1 is one file of one partition."""
        (rows.repartitionById(n_files, file_number.cast("int")).select(*self.schema.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.keys).parquet(path))

    def _misfits(self, path: str, target: int) -> list:
        """Partitions whose files have other sizes than they should, and how many files they need."""
        size = F.sum("length")
        need = F.greatest(F.lit(1), F.round(size / target)).cast("int").alias("need")
        fits = F.when(size <= target, F.count("*") == 1).otherwise((F.min("length") * 2 >= target) & (F.max("length") * 2 <= 3 * target))
        return self.files(path).groupBy(*self.keys).agg(need, fits.alias("fits")).where("not fits").drop("fits").collect()

    def _rewrite(self, rows: DataFrame, partitions: list, path: str) -> None:
        """Deal the rows of each listed partition out to the files that it needs."""
        starts, n_files = [], 0
        for p in partitions:
            starts.append((*[p[k] for k in self.keys], n_files, p.need))
            n_files += p.need
        plan = self.spark.createDataFrame(starts, ", ".join(f"{k} int" for k in self.keys) + ", _start int, _need int")
        dealt = rows.join(F.broadcast(plan), self._same(plan, rows)).select(
            *[rows[c] for c in self.schema.names], "_start", "_need", F.monotonically_increasing_id().alias("_row"))
        self._write(dealt, F.col("_start") + F.pmod("_row", "_need"), n_files, path)

    def _put_in_place(self) -> None:
        """Replace the partitions that were written anew, file by file as they are."""
        names = [r.path for r in self.files(self.fresh).select("path").orderBy("path").collect()]
        numbers = self.spark.createDataFrame(list(zip(names, range(len(names)))), "_file string, _number int")
        fresh = self.spark.read.schema(self.schema).parquet(self.fresh).withColumn("_path", F.regexp_replace("_metadata.file_path", "^file:/+", "/"))
        rows = fresh.join(F.broadcast(numbers.withColumn("_file", F.regexp_replace("_file", "^file:/+", "/"))), F.col("_path") == F.col("_file"))
        self._write(rows, F.col("_number"), len(names), self.path)
        self._note(False)

    def compact(self, target: int = TARGET_BYTES, attempts: int = 3) -> int:
        """Rewrite partitions until each is one file of at most ``target`` bytes, or several of about that size.

        In a larger partition every file has from half to one and a half times the
        target. As rows may take less room in larger files, sizes are checked and, if
        need be, corrected before the old files are touched. Returns how many
        partitions were rewritten. Lists of partitions and files reach the driver, no rows.
        """
        if self.interrupted():
            self._put_in_place()
        misfits = self._misfits(self.path, target)
        if not misfits:
            return 0
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        # What an earlier run left there is out of date.
        rows.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*self.keys).parquet(self.fresh)
        self._rewrite(rows, misfits, self.fresh)
        for _ in range(attempts - 1):
            wrong = self._misfits(self.fresh, target)
            wrong = [w for w in wrong if any(all(w[k] == m[k] for k in self.keys) for m in misfits)]
            if not wrong:
                break
            self._rewrite(self.spark.read.schema(self.schema).parquet(self.fresh).checkpoint(), wrong, self.fresh)
        self._note(True)
        self._put_in_place()
        return len(misfits)
