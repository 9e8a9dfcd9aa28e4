"""Latest-version merge: one current row per key, the newest extract winning.

Deliveries may repeat rows verbatim and re-extract a key later with revised
values. The current table keeps, per key, the row with the greatest version
column. It is computed as a grouped ``max_by`` over the whole row, which Spark
plans as a partial aggregation before the shuffle: copies and superseded
versions are dropped map-side, so a hot key costs one row per map task rather
than one task holding all of its rows. The result depends only on the set of
delivered rows, never on their order or on how often one was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], version: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``, columns unchanged.

    Rows equal in the keys and the version must be copies of each other. With
    ``columns``, only the keys, the version and those columns are carried, so the
    scan reads nothing else (a struct of all columns would defeat column pruning).
    """
    if columns is not None:
        keep = list(dict.fromkeys([*keys, version, *columns]))
        df = df.select(*keep)
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.max_by(packed, F.col(version)).alias("_row"))
    return out.select(*[F.col("_row")[c].alias(c) for c in cols])


def one_row_per_key(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are verbatim copies.

    Copies are dropped with ``distinct`` (a hash aggregate, pre-aggregated on every
    task), keeping the key in the row so different keys never merge. With
    ``columns`` only the keys and those columns are read.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    return df.distinct()


def month_extract(snapshot: DataFrame, month: str, key: str = "customer_key",
                  columns: list[str] | None = None) -> DataFrame:
    """One month's extract: rows of ``month``, latest ``extracted_at`` per customer.

    The month filter is pushed into the Parquet scan before the merge shuffles.
    """
    rows = snapshot.filter(F.col("snapshot_month") == F.lit(month).cast("date"))
    return latest_rows(rows, [key], "extracted_at", columns)


def current_snapshot(snapshot: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current feature table: latest extract per (customer_key, snapshot_month)."""
    return latest_rows(snapshot, ["customer_key", "snapshot_month"], "extracted_at", columns)
