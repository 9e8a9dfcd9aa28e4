"""Scoring records (JSON values plus the table schema), JSON and CSV readers.

A scoring record carries a row as one JSON object (NULL columns omitted, dates as
``yyyy-MM-dd``, timestamps as ISO-8601 with microseconds, NaN as ``"NaN"``) and the
table schema in Spark's JSON struct form, so the row can be rebuilt anywhere by
reading the values under the schema. Rows are rendered on the executors with
``to_json``; nothing is collected.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.sources.store import read_text, write_text

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
JSON_OPTIONS = {
    "timestampFormat": TS_FORMAT + "XXX",
    "timestampNTZFormat": TS_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def json_values(df: DataFrame) -> F.Column:
    """The row as one JSON object, NULL columns omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def scoring_records(df: DataFrame, key: str = "customer_key") -> DataFrame:
    """``key, vals, schema`` for every row: values as JSON plus the table schema."""
    schema_text = df.schema.json()
    return df.select(F.col(key), json_values(df).alias("vals"), F.lit(schema_text).alias("schema"))


def sample_record(df: DataFrame, key: str = "customer_key") -> DataFrame:
    """One scoring record: the row with the smallest key (a top-1, no full sort)."""
    return scoring_records(df.orderBy(F.col(key).asc_nulls_last()).limit(1), key)


def write_records(df: DataFrame, spark: SparkSession, values_path: str, schema_path: str) -> None:
    """Write the rows as JSON lines (NULL fields omitted) and the schema as one JSON file."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(values_path)
    write_text(spark, schema_path, df.schema.json())


def read_schema(spark: SparkSession, schema_path: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(read_text(spark, schema_path)))


def read_json_with_schema(spark: SparkSession, values_path: str, schema_path: str) -> DataFrame:
    """Read JSON lines under a stored schema: types restored, omitted fields NULL, nothing inferred."""
    schema = read_schema(spark, schema_path)
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(values_path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV data set with a header, keeping leading and trailing blanks."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TS_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .csv(path)
    )


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV feature extract with a header row.

    Without ``schema`` the types are inferred from the text (one extra pass over the
    file). CSV text carries no time zone, so inferred timestamps are returned as
    wall-clock ``timestamp_ntz`` values. Passing a schema skips inference.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TS_FORMAT)
        .option("dateFormat", DATE_FORMAT)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
