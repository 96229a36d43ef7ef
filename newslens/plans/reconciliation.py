"""Jobs that find and repair losses between the news topic and the results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.functions.partitioning import spread
from newslens.operators.reconciliation import pair_off, reconcile
from newslens.operators.scoring import score_to_results
from newslens.plans.topic import parse_news_topic_job
from newslens.plans.training import trained_model
from newslens.schemas import RESULT_COLUMNS, RESULTS
from newslens.session import fresh_dir, work_dir
from newslens.sources.tables import read_table


def topic_to_results_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: records kept by parsing, rows stored from them, and what either side lacks."""
    return reconcile(parse_news_topic_job(spark, data_dir), read_table(spark, data_dir, "stream_results"))


def repair_missing_results_job(spark: SparkSession, data_dir: str, repairs_dir: str | None = None) -> DataFrame:
    """Score the records whose result rows were lost, append the rows, and return them.

    The results table is ``stream_results`` together with the Parquet folder
    ``repairs_dir``, by default a new folder of the work folder.  Rows are
    appended there, so a second run on the same folder finds nothing missing.
    """
    work_dir(spark)
    model, labels = trained_model(spark, data_dir)
    repairs_dir = repairs_dir or fresh_dir(spark, "repaired-results")
    spark.createDataFrame([], RESULTS).write.mode("ignore").parquet(repairs_dir)
    stored = read_table(spark, data_dir, "stream_results").select(*RESULT_COLUMNS).union(
        spark.read.schema(RESULTS).parquet(repairs_dir).select(*RESULT_COLUMNS))
    missing = pair_off(parse_news_topic_job(spark, data_dir), stored).where("lost > 0").checkpoint()
    # Equal records are scored once and written as often as they are missing.
    scored = score_to_results(model, labels, spread(missing).withColumnRenamed("headline", "text"), keep=["lost"])
    rows = (scored.select(*RESULT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "lost")).alias("copy"))
            .drop("copy").checkpoint())
    rows.write.mode("append").parquet(repairs_dir)
    return rows
