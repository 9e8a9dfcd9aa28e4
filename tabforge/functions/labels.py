"""Indicator column naming shared by every encoder.

A categorical value becomes the indicator ``enc_<column>_<label>``. The label is
the value's text with ``+`` and ``$`` deleted and each space, ``.`` and ``-``
turned into ``_``; other characters, accents included, stay, and NULL is written
``None``. In the ordered value list, a name equal (ignoring case) to an earlier one
gets the suffix ``__2``, the next ``__3`` and so on, so no two indicators can
collide, even on case-insensitive stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import materialize

# Characters rewritten in labels: the first three become "_", the last two are deleted.
LABEL_FROM = " .-+$"
LABEL_TO = "___"
NULL_LABEL = "None"
PREFIX = "enc_"


def sanitized_label(value: Column) -> Column:
    """The label of a value's text; NULL gives ``None``."""
    return F.coalesce(F.translate(value, LABEL_FROM, LABEL_TO), F.lit(NULL_LABEL))


def with_indicator_names(
    df: DataFrame,
    col_name: str = "col_name",
    value: str = "value",
    rank: str = "rank",
    label: str = "label",
    name: str = "name",
) -> DataFrame:
    """Add the label and the indicator name, unique ignoring case, to a ranked value list.

    ``df`` holds one row per (column, value) with a rank inside the column. Equal names are numbered in rank order.
    A numbered name can still meet another value's own name (``a b``, ``a-b`` and ``a b--2``), also one of another
    column; then the later value takes its next number, until all names differ. That is rare, so mostly one look
    at the names suffices. Windows run over equal names, never over a whole column.
    """
    base, number = "_base", "_number"
    order = [F.col(col_name), F.col(rank)]
    named = df.withColumn(label, sanitized_label(F.col(value)))
    named = named.withColumn(base, F.concat(F.lit(PREFIX), F.col(col_name), F.lit("_"), F.col(label)))
    named = named.withColumn(number, F.row_number().over(Window.partitionBy(F.lower(F.col(base))).orderBy(*order)))
    full = F.when(F.col(number) == 1, F.col(base)).otherwise(F.concat_ws("__", base, number))
    named = materialize(named.withColumn(name, full))
    taken = F.row_number().over(Window.partitionBy(F.lower(F.col(name))).orderBy(*order)) > 1
    while not named.withColumn("_taken", taken).filter("_taken").isEmpty():
        named = named.withColumn("_taken", taken).withColumn(number, F.col(number) + F.col("_taken").cast("int"))
        named = materialize(named.withColumn(name, full).drop("_taken"))
    return named.drop(base, number)
