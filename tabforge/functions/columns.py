"""Column typing: SQL type names and the categorical / numeric split.

The transformers treat ``string`` columns as categorical and ``double``, ``int``
and ``bigint`` columns as numeric; everything else passes through untouched.
The split is driven by the schema alone, so it costs no Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NUMERIC_TYPES = ("double", "int", "bigint")
CATEGORICAL_TYPES = ("string",)


def sql_type(dt: T.DataType) -> str:
    """The SQL name of a type: bigint, int, double, string, date, timestamp_ntz, ..."""
    return dt.simpleString()


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, sql_type(f.dataType)) for f in df.schema.fields]


def kind_of(type_name: str, numeric_types=NUMERIC_TYPES) -> str:
    if type_name in CATEGORICAL_TYPES:
        return "categorical"
    if type_name in numeric_types:
        return "numeric"
    return "other"


def split_columns(
    df: DataFrame, exclude: list[str] | tuple[str, ...] = (), numeric_types=NUMERIC_TYPES
) -> tuple[list[str], list[str]]:
    """(categorical, numeric) column names in schema order, leaving out ``exclude``."""
    cat, num = [], []
    for name, t in column_types(df):
        if name in exclude:
            continue
        k = kind_of(t, numeric_types)
        if k == "categorical":
            cat.append(name)
        elif k == "numeric":
            num.append(name)
    return cat, num


def column_type_table(spark: SparkSession, df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per column: position, col_name, data_type and kind (or 'excluded')."""
    rows = []
    for i, (name, t) in enumerate(column_types(df), start=1):
        kind = "excluded" if name in exclude else kind_of(t)
        rows.append((i, name, t, kind))
    schema = "position int, col_name string, data_type string, kind string"
    return spark.createDataFrame(rows, schema)


def is_integral(type_name: str) -> bool:
    return type_name in ("int", "bigint", "smallint", "tinyint")
