"""Streaming scoring requests: ingest, transform and score as requests arrive.

Each job reads request files as they land (Structured Streaming file source with a
checkpoint, so a restart resumes after the last committed file), validates and
types each payload with the same rules as the batch ingestion, and appends to
keyed tables idempotently (``sinks.append_new``): a client retry or a replayed
micro-batch never adds a second row for a ``request_id``, and a request whose
``received_at`` is hours late is never dropped, because no watermark is involved.
Rules and models are loaded once when the stream starts, never refitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabforge.operators.boosting import Model, score_rows
from tabforge.operators.requests import REQUEST_FIELDS, parse_requests
from tabforge.operators.rules import RuleSet, apply_rules
from tabforge.plans.modeling import apply_modeling_rules
from tabforge.streaming.sinks import append_new

REQUEST_KEY = "request_id"
DAY = "received_date"
ACCEPTED = ["request_id", "received_at", "customer_key", "source_system"] + [f for f, _ in REQUEST_FIELDS]
QUARANTINE = ["request_id", "received_at", "payload", "reason"]


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Request files under ``source`` as a stream, oldest file first."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool = True,
           interval: str = "10 seconds") -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def _parsed(batch: DataFrame) -> DataFrame:
    return parse_requests(batch.dropDuplicates([REQUEST_KEY])).withColumn(DAY, F.to_date(F.col("received_at")))


def start_ingest(spark: SparkSession, source: str, accepted: str, quarantine: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Validate and type each request; append accepted rows and quarantined ones with a reason."""

    def each(batch: DataFrame, batch_id: int) -> None:
        p = _parsed(batch).persist()
        append_new(spark, p.filter(F.col("accepted")).select(*ACCEPTED, DAY), accepted, REQUEST_KEY, DAY)
        append_new(spark, p.filter(~F.col("accepted")).select(*QUARANTINE, DAY), quarantine, REQUEST_KEY, DAY)
        p.unpersist()

    return _start(request_stream(spark, source, files_per_batch), each, checkpoint, available_now)


def start_transform(spark: SparkSession, source: str, rules: RuleSet, out: str, checkpoint: str,
                    available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Apply saved transformation rules to each accepted request; append model-ready rows."""
    fields = [f for f, _ in REQUEST_FIELDS]

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch).persist()  # a filter on uncached rows would repeat the parsing
        ok = parsed.filter(F.col("accepted")).select(REQUEST_KEY, "customer_key", *fields, DAY)
        done = apply_rules(ok.select(*fields, REQUEST_KEY, "customer_key", DAY), rules)
        rows = done.select(REQUEST_KEY, "customer_key", *fields, "enc", "scl", DAY)
        append_new(spark, rows, out, REQUEST_KEY, DAY)
        parsed.unpersist()

    return _start(request_stream(spark, source, files_per_batch), each, checkpoint, available_now)


def start_scoring(spark: SparkSession, source: str, rules: RuleSet, model: Model, out: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Score each accepted request with saved modeling rules and a trained model; append scores."""
    fields = [f for f, _ in REQUEST_FIELDS]

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch).persist()
        ok = parsed.filter(F.col("accepted"))
        treated = apply_modeling_rules(ok.select(REQUEST_KEY, *fields), rules, with_labels=False, key=REQUEST_KEY)
        scored = score_rows(model, treated, [REQUEST_KEY])
        rows = ok.select(REQUEST_KEY, "customer_key", DAY).join(scored, REQUEST_KEY)
        append_new(spark, rows.select(REQUEST_KEY, "customer_key", "score", "y_pred", DAY), out, REQUEST_KEY, DAY)
        parsed.unpersist()

    return _start(request_stream(spark, source, files_per_batch), each, checkpoint, available_now)
