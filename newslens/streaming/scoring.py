"""Scoring the news topic as a stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.partitioning import spread
from newslens.operators.scoring import rescore_results, score_to_results
from newslens.operators.topic import parse_news_topic
from newslens.sinks.models import load_model
from newslens.sinks.results import write_batch_parquet
from newslens.sources.topic import read_news_stream
from newslens.streaming.runner import DEFAULT_TRIGGER, start_foreach_batch
from newslens.streaming.sinks import ResultsBatchWriter, read_rejects, read_results

RECORD_KEY = ("topic_partition", "msg_offset")


def score_stream(raw: DataFrame, model: PipelineModel, labels: list[str],
                 keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Topic records -> results rows (plus ``keep`` columns), with no shuffle.

    Parsing, filtering and every model stage are narrow, so the plan streams
    record by record; the same function scores a batch DataFrame.
    """
    parsed = parse_news_topic(raw, keep=list(keep))
    return score_to_results(model, labels, parsed, keep=list(keep))


class ScoringBatchWriter(ResultsBatchWriter):
    """Score one micro-batch of raw topic records and write it.

    The raw batch is spread over the cluster's cores first, then parsed and
    scored, so a micro-batch arriving in a few partitions (a few Kafka
    partitions or files) still uses every core for the model.
    """

    def __init__(self, root: str, model: PipelineModel, labels: list[str],
                 keep: tuple[str, ...] = RECORD_KEY, jdbc: tuple[str, str, dict] | None = None):
        super().__init__(root, keep, labels, jdbc)
        self.model = model

    def scored(self, raw_batch: DataFrame) -> DataFrame:
        """The raw micro-batch spread over the cores, parsed and scored."""
        return score_stream(spread(raw_batch), self.model, self.labels, tuple(self.keep))

    def __call__(self, raw_batch: DataFrame, batch_id: int) -> None:
        super().__call__(self.scored(raw_batch), batch_id)


def start_scoring(raw: DataFrame, model: PipelineModel, labels: list[str], sink_root: str,
                  checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                  keep: tuple[str, ...] = RECORD_KEY,
                  jdbc: tuple[str, str, dict] | None = None) -> StreamingQuery:
    """Score ``raw`` every trigger into the replay-safe folders under ``sink_root``.

    Valid rows go to ``results``, rows breaking the table rules to
    ``rejects`` with a reason, and each non-empty batch's row count to
    ``batch_counts``.  Offsets and commits live in ``checkpoint``; after a
    restart the last uncommitted batch is replayed and overwrites its output.
    ``jdbc = (url, table, properties)`` also appends valid rows to a
    relational results table.
    """
    writer = ScoringBatchWriter(sink_root, model, labels, keep, jdbc)
    return start_foreach_batch(raw, writer, checkpoint, trigger)


def scored_output(spark: SparkSession, sink_root: str, keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Every row the scoring stream wrote, with the record's own source: results and rejects together.

    A folder that no batch has written yet (no rows, or no rejects) reads as
    empty, on any file system.
    """
    key_schema = "".join(f"{k} {'int' if k == 'topic_partition' else 'bigint'}, " for k in keep)
    cols = list(keep) + ["headline", "sentiment", "confidence", "ingested_at", F.col("record_source").alias("source")]
    empty = spark.createDataFrame([], key_schema + "headline string, sentiment string, "
                                  "confidence double, ingested_at bigint, source string")
    parts = []
    for reader in (read_results, read_rejects):
        try:
            parts.append(reader(spark, sink_root, key_schema + "record_source string, ").select(*cols))
        except AnalysisException:  # nothing written to this folder
            continue
    out = empty
    for part in parts:
        out = out.unionByName(part)
    return out


def run_live_scoring(spark: SparkSession, model_dir: str, bootstrap_servers: str, topic: str,
                     sink_root: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                     jdbc: tuple[str, str, dict] | None = None,
                     max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """The live scoring service: the saved model scores the Kafka topic.

    Loads the model and its labels from ``model_dir``, subscribes from the
    latest offsets tolerating lost ones, and scores every ``trigger`` into
    the replay-safe folders under ``sink_root`` (and, with ``jdbc``, the
    relational results table).  Restarting with the same ``checkpoint``
    resumes where it stopped.
    """
    model, labels = load_model(spark, model_dir)
    raw = read_news_stream(spark, bootstrap_servers, topic, max_offsets_per_trigger=max_offsets_per_trigger)
    return start_scoring(raw, model, labels, sink_root, checkpoint, trigger, jdbc=jdbc)


class RescoreBatchWriter:
    """Re-score one micro-batch of stored results rows and write it by batch id."""

    def __init__(self, path: str, model: PipelineModel, labels: list[str]):
        self.path = path
        self.model = model
        self.labels = labels

    def __call__(self, results_batch: DataFrame, batch_id: int) -> None:
        rescored = rescore_results(spread(results_batch), self.model, self.labels)
        write_batch_parquet(rescored, self.path, batch_id, ())
