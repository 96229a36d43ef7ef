"""Row work is dealt evenly over the cores, however the input's files are laid out."""

import pytest
from pyspark.sql import functions as F

from newslens.functions.partitioning import spread


@pytest.fixture
def small_splits(spark):
    """Files are cut into one byte range per core, as files of some megabytes are."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield
    spark.conf.set(name, before)


def test_a_file_of_one_row_group_is_spread_over_every_core(spark, tmp_path, small_splits):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "rows")
    spark.range(8000).coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.rdd.getNumPartitions() >= cores
    spread_rows = spread(stored)
    sizes = [r["count"] for r in spread_rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000
    assert len(sizes) >= cores and max(sizes) <= 2 * 8000 / cores
    assert spread_rows.agg(F.sum("id")).first()[0] == sum(range(8000))
