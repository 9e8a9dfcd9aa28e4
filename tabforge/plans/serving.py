"""Serving-side jobs: record lookups, scoring records and scoring-request ingestion."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.latest import one_row_per_key
from tabforge.operators.lookup import record_arrays, record_counts, record_json, records_for_ids, requested_ids
from tabforge.operators.pages import record_pages
from tabforge.operators.requests import REQUEST_FIELDS, parse_requests
from tabforge.session import data_tag, work_dir
from tabforge.sources.records import sample_record, scoring_records, write_records
from tabforge.sources.tables import ACTIVITY, BATCH, LOOKUPS, REQUESTS, read_table, sql_session, write_table

HOUSE_ACCOUNT = 4990000017
KEY = "customer_key"
ACCEPTED_COLUMNS = ["request_id", "received_at", KEY, "source_system"] + [f for f, _ in REQUEST_FIELDS]


# ---- lookups ----------------------------------------------------------------------


def lookup_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account record of each customer id in the lookup requests, as a JSON object."""
    acts = read_table(spark, data_dir, ACTIVITY)
    ids = requested_ids(read_table(spark, data_dir, LOOKUPS))
    return records_for_ids(acts, ids)


def lookup_one_customer(spark: SparkSession, data_dir: str, customer_id: int = HOUSE_ACCOUNT) -> DataFrame:
    """All account records of one customer id; the id is a bound literal pushed into the scan."""
    acts = read_table(spark, data_dir, ACTIVITY)
    hit = acts.filter(F.col(KEY) == F.lit(customer_id).cast("bigint"))
    return hit.select(F.col(KEY), F.col("activity_id"), record_json(acts).alias("record"))


# Example of a lookup text; {cx} stands for the customer id.
ACTIVITY_BY_TYPE = (
    "SELECT activity_type, count(*) AS n_records, sum(amount) AS total, max(activity_ts) AS last_ts "
    "FROM account_activity WHERE customer_key = {cx} GROUP BY activity_type"
)


def lookup_by_sql_text(spark: SparkSession, data_dir: str, text: str = ACTIVITY_BY_TYPE, customer_id: int = HOUSE_ACCOUNT) -> DataFrame:
    """What a caller's SQL text selects for one customer id, also written as one JSON array of records.

    The id is bound as a value and never becomes part of the text; anything but an integer is refused.
    """
    if type(customer_id) is not int:
        raise TypeError("the customer id must be an integer")
    found = sql_session(spark, data_dir, text).sql(text.replace("{cx}", ":cx"), args={"cx": customer_id})
    records = found.select(F.to_json(F.struct("*")).alias("record")).agg(F.array_join(F.array_agg("record"), ",").alias("records"))
    path = work_dir(spark, "lookup", data_tag(data_dir), "by_sql_text")
    records.select(F.concat(F.lit("["), "records", F.lit("]"))).write.mode("overwrite").text(path)
    return found


def lookup_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup request with how many records its customer id has (0 for unknown or NULL ids)."""
    reqs = read_table(spark, data_dir, LOOKUPS)
    counts = record_counts(read_table(spark, data_dir, ACTIVITY), reqs)
    j = reqs.join(counts, KEY, "left")
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    return j.select("lookup_id", KEY, n.alias("n_records"), (n > 0).alias("found"))


def lookup_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested customer id with one JSON array of all its records (``[]`` when none), long ones in several rows."""
    ids = requested_ids(read_table(spark, data_dir, LOOKUPS))
    return record_arrays(read_table(spark, data_dir, ACTIVITY), ids)


def lookup_record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested customer id with its records, oldest first, in pages that a caller can fetch one by one."""
    ids = requested_ids(read_table(spark, data_dir, LOOKUPS))
    return record_pages(read_table(spark, data_dir, ACTIVITY), ids, ["activity_ts", "activity_id"])


# ---- scoring records --------------------------------------------------------------


def export_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    base = work_dir(spark, "export", data_tag(data_dir))
    return {"values": base + "/values", "schema": base + "/schema.json"}


def export_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row as JSON values plus the schema; the values and schema are also written as files."""
    batch = read_table(spark, data_dir, BATCH)
    p = export_paths(spark, data_dir)
    write_records(batch, spark, p["values"], p["schema"])
    return scoring_records(batch)


def sample_scoring_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scoring record: the batch row with the smallest customer key, with the schema."""
    return sample_record(read_table(spark, data_dir, BATCH))


# ---- scoring requests -------------------------------------------------------------


def ingest_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    base = work_dir(spark, "ingest", data_tag(data_dir))
    return {"accepted": base + "/accepted", "quarantine": base + "/quarantine"}


def validated_requests(requests: DataFrame) -> DataFrame:
    """Requests (one per request_id) with ``accepted``, ``reason`` and the typed fields."""
    return parse_requests(one_row_per_key(requests, ["request_id"]))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("accepted")).select(*ACCEPTED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("accepted")).select("request_id", "received_at", "payload", "reason")


def ingest_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the scoring requests; write accepted rows and the quarantine; return accepted."""
    p = ingest_paths(spark, data_dir)
    parsed = validated_requests(read_table(spark, data_dir, REQUESTS)).persist(StorageLevel.MEMORY_AND_DISK)
    # Both outputs are rewritten whole, so a rerun never adds a second row for a request_id.
    write_table(accepted_rows(parsed), p["accepted"])
    write_table(quarantined_rows(parsed), p["quarantine"])
    parsed.unpersist()
    return spark.read.parquet(p["accepted"])


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_rows(validated_requests(read_table(spark, data_dir, REQUESTS)))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ----

LOOKUP_REQUEST_SUMMARY_SQL = (
    "WITH c AS (SELECT customer_key, count(*) AS n FROM account_activity GROUP BY 1) "
    "SELECT r.lookup_id, r.customer_key, CAST(coalesce(c.n, 0) AS BIGINT) AS n_records, coalesce(c.n, 0) > 0 AS found "
    "FROM lookup_requests r LEFT JOIN c ON r.customer_key = c.customer_key"
)


def _ingest_sql() -> str:
    checks, fields = [], []
    for f, t in REQUEST_FIELDS:
        jt = f"json_type(payload, '$.{f}')"
        if t == "string":
            checks.append(f"coalesce({jt} IN ('VARCHAR', 'NULL'), true)")
            fields.append(f"json_extract_string(payload, '$.{f}') AS {f}")
        elif t == "double":
            checks.append(f"coalesce({jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)")
            fields.append(f"CAST(json_extract(payload, '$.{f}') AS DOUBLE) AS {f}")
        else:
            num = f"TRY_CAST(json_extract(payload, '$.{f}') AS DOUBLE)"
            checks.append(
                f"coalesce({jt} = 'NULL' OR ({jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {num} = floor({num}) "
                f"AND {num} BETWEEN -2147483648 AND 2147483647), true)"
            )
            fields.append(f"CAST({num} AS INTEGER) AS {f}")
    return (
        "WITH r AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1), "
        "p AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS root FROM r) "
        "SELECT request_id, received_at, customer_key, source_system, " + ", ".join(fields) + " FROM p "
        "WHERE root = 'OBJECT' AND " + " AND ".join(checks)
    )


INGEST_SCORING_REQUESTS_SQL = _ingest_sql()

LOOKUP_BY_SQL_TEXT_SQL = ACTIVITY_BY_TYPE.replace("{cx}", str(HOUSE_ACCOUNT))
