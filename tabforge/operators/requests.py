"""Validation and typing of JSON scoring requests.

A payload is accepted when it parses as one JSON object and every known field it
carries is JSON null or of the field's type: a JSON string for string fields, any
JSON number for double fields, an integral number within range for int fields.
Unknown fields are ignored and absent fields become NULL, so ``{}`` is accepted.
Everything else (cut-off text, ``null``, ``[]``, the empty string, ``"712"`` or
``"n/a"`` in a numeric field, a number in a text field) is rejected with a reason.

Payloads are parsed once into Spark's VARIANT type, whose per-value type
(``schema_of_variant``) tells a JSON string from a number exactly, something the
lenient JSON reader cannot (it turns ``"712"`` into 712 and 5 into ``"5"``). All
checks are built-in expressions evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 16 feature fields a request may carry, typed as in the feature extract.
REQUEST_FIELDS: list[tuple[str, str]] = [
    ("segment", "string"),
    ("plan_name", "string"),
    ("region_code", "int"),
    ("home_city", "string"),
    ("channel_pref", "string"),
    ("balance", "double"),
    ("credit_score", "int"),
    ("tenure_months", "int"),
    ("monthly_spend", "double"),
    ("support_calls", "int"),
    ("avg_txn_amt", "double"),
    ("days_since_login", "int"),
    ("has_card", "int"),
    ("opted_in", "int"),
    ("autopay", "string"),
    ("paperless", "string"),
]


def _path(field: str) -> str:
    return "$." + field


def _kind(field: str) -> str:
    return "_k_" + field


def _ok(field: str) -> str:
    return "_ok_" + field


def _field_ok(v: Column, field: str, typ: str) -> Column:
    """True when the field is absent, JSON null, or of the required JSON type.

    Reads the field's JSON type from the ``_k_<field>`` column computed earlier.
    """
    kind = F.col(_kind(field))
    absent_or_null = kind.isNull() | (kind == F.lit("VOID"))
    numeric = (kind == F.lit("BIGINT")) | (kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL(")
    if typ == "string":
        good = kind == F.lit("STRING")
    elif typ == "double":
        good = numeric
    else:
        path = _path(field)
        as_int = F.try_variant_get(v, path, "int")
        good = numeric & as_int.isNotNull() & (as_int.cast("double") == F.try_variant_get(v, path, "double"))
    return absent_or_null | F.coalesce(good, F.lit(False))


def parse_requests(df: DataFrame, payload: str = "payload", fields=REQUEST_FIELDS) -> DataFrame:
    """Add ``accepted``, ``reason`` and the typed fields parsed from ``payload``.

    Built in stages (parse, JSON types, checks, result) so that each stage's
    generated code stays small and every value is computed once.
    """
    cols = df.columns
    # The parser stops after the first value. Wrapped in brackets and in an object, text behind it shows.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"p":'), F.col(payload), F.lit("}")))
    single = inside.isNotNull() & F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    parsed = df.withColumns({"_v": F.try_parse_json(F.col(payload)), "_single": single})
    vc = F.col("_v")
    kinds = parsed.select(
        "*",
        F.schema_of_variant(vc).alias("_root"),
        *[F.schema_of_variant(F.variant_get(vc, _path(f), "variant")).alias(_kind(f)) for f, _ in fields],
    )
    checked = kinds.select(
        *cols, "_v", "_single", "_root", *[_field_ok(vc, f, t).alias(_ok(f)) for f, t in fields]
    )
    bad_field = F.lit(None).cast("string")
    for f, _ in reversed(fields):
        bad_field = F.when(~F.col(_ok(f)), F.lit(f)).otherwise(bad_field)
    is_object = F.coalesce(F.col("_root").startswith("OBJECT<"), F.lit(False))
    reason = (
        F.when(vc.isNull() | ~F.col("_single"), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(bad_field.isNotNull(), F.concat(F.lit("bad_type:"), bad_field))
    )
    typed = [F.try_variant_get(vc, _path(f), t).alias(f) for f, t in fields]
    out = checked.select(*cols, reason.alias("reason"), *typed)
    return out.withColumn("accepted", F.col("reason").isNull())
