"""A results folder that merges the small files its batches leave behind."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.schemas import RESULT_COLUMNS
from newslens.session import fresh_dir
from newslens.sinks.results import read_results_parquet, write_results_parquet


class ResultsFolder:
    """A new folder of results by UTC day, filled and compacted by the run that makes it.

    Every batch leaves at least one file in each day it touches. ``compact`` merges
    those of closed days. Merged files are complete before a day is swapped, and
    the next ``compact`` finishes swaps that a crash cut short, so no row is lost.
    A batch of a closed day must not be written again after ``compact``.
    """

    def __init__(self, spark: SparkSession, rows_per_file: int = 1_000_000):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.path = fresh_dir(spark, "results-folder")
        # Spark's readers pass over names with an underscore.
        self._merged, self._replaced = (os.path.join(self.path, name) for name in ("_merged", "_replaced"))

    def write(self, results: DataFrame, batch_id: int) -> None:
        write_results_parquet(results, self.path, batch_id)

    def read(self) -> DataFrame:
        """The stored rows with their ``day`` and the ``data_file`` that holds them."""
        return read_results_parquet(self.spark, self.path).select(
            *RESULT_COLUMNS, "day", F.col("_metadata.file_path").alias("data_file"))

    def compact(self) -> None:
        """Rewrite each day but the newest that has more files than one per started ``rows_per_file`` rows."""
        if self._exists(self._merged, "_SUCCESS"):
            self._swap()
        self._remove(self._merged)
        stored = read_results_parquet(self.spark, self.path)
        # One row per day.
        days = (stored.groupBy("day", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
                .groupBy("day").agg(F.count("*").alias("files"), F.ceil(F.sum("rows") / self.rows_per_file).alias("needed"))
                .collect())
        newest = max((d["day"] for d in days), default=None)
        crowded = [(d["day"], d["needed"]) for d in days if d["day"] != newest and d["files"] > d["needed"]]
        if not crowded:
            return
        needed = F.broadcast(self.spark.createDataFrame(crowded, "day date, needed bigint"))
        part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("needed"))
        (stored.select("*", "_metadata").join(needed, "day").withColumn("part", part).repartition("day", "part")
         .select(*RESULT_COLUMNS, "day", F.lit(-1).alias("batch_id"))
         .write.partitionBy("day", "batch_id").parquet(self._merged))
        self._swap()
        self._remove(self._merged)

    def _swap(self) -> None:
        """Put merged days in the place of the old ones; starts again where it was cut short."""
        fs, path = self._files()
        fs.mkdirs(path(self._replaced))
        for status in fs.listStatus(path(self._merged)):
            day = status.getPath().getName()
            if not day.startswith("day="):
                continue
            here, old = os.path.join(self.path, day), os.path.join(self._replaced, day)
            if not fs.exists(path(old)):
                self._rename(here, old)
            self._rename(os.path.join(self._merged, day), here)
        self._remove(self._replaced)

    def _rename(self, source: str, target: str) -> None:
        fs, path = self._files()
        if not fs.rename(path(source), path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def _exists(self, *parts: str) -> bool:
        fs, path = self._files()
        return fs.exists(path(os.path.join(*parts)))

    def _remove(self, folder: str) -> None:
        """Delete one of the two work folders, whose files this object wrote."""
        fs, path = self._files()
        fs.delete(path(folder), True)

    def _files(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path
