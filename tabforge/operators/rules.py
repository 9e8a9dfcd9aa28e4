"""Preprocessing rules: fit on one table, store as a rule table, replay on another.

Four rule kinds, applied in this order:

* ``mode``        categorical NULL -> the most frequent non-NULL value (ties: smaller text)
* ``mean``        numeric NULL/NaN -> the mean of the other values, cast to the column's
                  type (integers truncate toward zero); a column without values stays NULL
* ``vocabulary``  the top-50 values of each categorical column (ties: smaller text), each
                  with its indicator name; applied as map ``enc`` of 0/1 indicators
* ``scaler``      mean and sample deviation; applied as map ``scl`` of (x - mu) / sigma,
                  NULL where sigma is zero or undefined

Fitting costs two aggregations over the input, however many columns it has: one
value count over all categorical columns and one numeric profile over all
numeric columns. Post-imputation vocabularies and scaler moments are derived
from those exactly (moved NULL counts; pooled moments), so no fit needs to see
the output of an earlier apply. Only the fitted rules, bounded by the number of
columns times the vocabulary size, ever reach the driver.

Rules are stored as one table of
``stage, col_name, rank, value, mu, sigma, output_col``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import column_types, is_integral
from tabforge.functions.labels import with_indicator_names
from tabforge.operators.counts import counts_after_fill, modes, ranked, value_counts
from tabforge.operators.stats import filled_moments, numeric_profile

RULE_SCHEMA = "stage string, col_name string, rank int, value string, mu double, sigma double, output_col string"
VOCAB_SIZE = 50


@dataclass
class RuleSet:
    """Fitted rules, in column order. Bounded by columns x vocabulary size."""

    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    vocab: dict[str, list[tuple[str | None, str]]] = field(default_factory=dict)
    scaler: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    # Optional column roles (modeling rules): col -> (position, role, sql type).
    roles: dict[str, tuple[int, str, str]] = field(default_factory=dict)

    # ---- rule table ------------------------------------------------------
    def rows(self) -> list[tuple]:
        out: list[tuple] = []
        for c, v in self.modes.items():
            out.append(("mode", c, None, v, None, None, None))
        for c, m in self.means.items():
            out.append(("mean", c, None, None, m, None, None))
        for c, entries in self.vocab.items():
            for i, (v, name) in enumerate(entries, start=1):
                out.append(("vocabulary", c, i, v, None, None, name))
        for c, (mu, sigma) in self.scaler.items():
            out.append(("scaler", c, None, None, mu, sigma, None))
        for c, (pos, role, typ) in self.roles.items():
            out.append(("role", c, pos, role, None, None, typ))
        return out

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), RULE_SCHEMA)

    @classmethod
    def from_rows(cls, rows) -> "RuleSet":
        rs = cls()
        vocab: dict[str, list[tuple[int, str | None, str]]] = {}
        roles = []
        for r in rows:
            stage, c, rank, value, mu, sigma, out = (
                r["stage"], r["col_name"], r["rank"], r["value"], r["mu"], r["sigma"], r["output_col"],
            )
            if stage == "mode":
                rs.modes[c] = value
            elif stage == "mean":
                rs.means[c] = mu
            elif stage == "vocabulary":
                vocab.setdefault(c, []).append((rank, value, out))
            elif stage == "scaler":
                rs.scaler[c] = (mu, sigma)
            elif stage == "role":
                roles.append((rank, c, value, out))
        for c, entries in vocab.items():
            rs.vocab[c] = [(v, n) for _, v, n in sorted(entries, key=lambda e: e[0])]
        for pos, c, role, typ in sorted(roles):
            rs.roles[c] = (pos, role, typ)
        return rs

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rule table (JSON lines), replacing earlier rules at ``path``."""
        self.to_table(spark).coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleSet":
        """Read a rule table written by :meth:`save`; types come from the stored schema."""
        return cls.from_rows(read_rule_table(spark, path).collect())

    def columns_of(self) -> set[str]:
        return set(self.modes) | set(self.means) | set(self.vocab) | set(self.scaler)

    def missing_columns(self, df: DataFrame) -> list[str]:
        """Rule columns that ``df`` lacks; their rules are skipped on apply."""
        have = set(df.columns)
        seen, out = set(), []
        for c in list(self.modes) + list(self.means) + list(self.vocab) + list(self.scaler):
            if c not in have and c not in seen:
                seen.add(c)
                out.append(c)
        return out


def read_rule_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULE_SCHEMA).json(path)


# ---- fitting ---------------------------------------------------------------


def _columns_frame(spark: SparkSession, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")


def mode_table(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_name, value, n``: the most frequent non-NULL value per column; NULL/0 if none."""
    best = modes(value_counts(df, cols))
    return (
        _columns_frame(spark, cols)
        .join(best, "col_name", "left")
        .select("col_name", "value", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "_pos")
    )


def vocabulary_table(counts: DataFrame, k: int = VOCAB_SIZE) -> DataFrame:
    """``col_name, rank, value, n, output_col`` for the top-``k`` values of each column."""
    top = ranked(counts, k)
    named = with_indicator_names(top, label="_label", name="output_col")
    return named.select("col_name", F.col("rank").cast("int").alias("rank"), "value", "n", "output_col")


def numeric_rule_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_name, n, mean, fill, sigma`` on the raw values (NULL and NaN missing)."""
    types = dict(column_types(df))
    ints = [c for c in cols if is_integral(types[c])]
    prof = numeric_profile(df, cols)
    fill = F.when(F.col("col_name").isin(ints), F.col("mean").cast("bigint").cast("double")).otherwise(F.col("mean"))
    return prof.select(
        "col_name",
        F.col("count").alias("n"),
        F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("count") > 0, fill).alias("fill"),
        "stddev",
        "n_rows",
        "m2",
    )


def fit_rules(
    spark: SparkSession,
    df: DataFrame,
    cat_cols: list[str],
    num_cols: list[str],
    *,
    scale: bool = True,
    vocab_after_fill: bool = True,
    k: int = VOCAB_SIZE,
) -> RuleSet:
    """Fit mode, mean, vocabulary (and scaler) rules with two passes over ``df``.

    The vocabulary is fitted on the mode-imputed values and the scaler on the
    mean-imputed values, as if each step saw the previous step's output.
    """
    rs = RuleSet()
    if cat_cols:
        counts = value_counts(df, cat_cols).persist()
        best = modes(counts).collect()
        found = {r["col_name"]: r["value"] for r in best}
        for c in cat_cols:
            rs.modes[c] = found.get(c)
        fills = spark.createDataFrame([(c, rs.modes[c]) for c in cat_cols], "col_name string, fill string")
        filled = counts_after_fill(counts, fills) if vocab_after_fill else counts
        vocab_rows = vocabulary_table(filled, k).collect()
        counts.unpersist()
        per_col: dict[str, list] = {c: [] for c in cat_cols}
        for r in sorted(vocab_rows, key=lambda r: (r["col_name"], r["rank"])):
            per_col[r["col_name"]].append((r["value"], r["output_col"]))
        for c in cat_cols:
            rs.vocab[c] = per_col[c]
    if num_cols:
        stats = {r["col_name"]: r for r in numeric_rule_table(df, num_cols).collect()}
        for c in num_cols:
            r = stats.get(c)
            if r is None:  # no rows at all
                rs.means[c] = None
                if scale:
                    rs.scaler[c] = (None, None)
                continue
            rs.means[c] = r["mean"]
            if scale:
                fill = r["fill"]
                _, mu, sd = filled_moments(r["n"], r["mean"], r["m2"], r["n_rows"] - r["n"], fill)
                rs.scaler[c] = (mu, sd)
    return rs


# ---- applying --------------------------------------------------------------


def _fill_expr(c: str, typ: str, rs: RuleSet) -> Column:
    col = F.col(c)
    if c in rs.modes and rs.modes[c] is not None:
        return F.coalesce(col, F.lit(rs.modes[c]).cast(typ))
    if c in rs.means and rs.means[c] is not None:
        m = rs.means[c]
        if is_integral(typ):
            return F.coalesce(col, F.lit(int(math.trunc(m))).cast(typ))
        if typ in ("double", "float"):
            return F.when(col.isNull() | F.isnan(col), F.lit(m).cast(typ)).otherwise(col)
        return F.coalesce(col, F.lit(m).cast(typ))
    return col


def enc_map(filled: dict[str, Column], types: dict[str, str], rs: RuleSet, order: list[str]) -> Column:
    """Map of indicator name -> 0/1 for the vocabulary columns present in ``order``.

    Per column, one ``transform`` over the literal vocabulary compares the value with
    every entry (NULL entry matching NULL), so the generated code stays small however
    large the vocabularies are. (A flat array of comparisons was twice as slow: its
    generated methods grow past the size the JVM compiles.) Non-text columns are
    compared by their text form.
    """
    maps: list[Column] = []
    for c in order:
        if c not in rs.vocab or c not in filled or not rs.vocab[c]:
            continue
        entries = rs.vocab[c]
        names = F.array(*[F.lit(n) for _, n in entries])
        values = F.array(*[F.lit(v).cast("string") for v, _ in entries])
        x = filled[c] if types[c] == "string" else filled[c].cast("string")
        flags = F.transform(values, lambda v: x.eqNullSafe(v).cast("int"))
        maps.append(F.map_from_arrays(names, flags))
    typ = T.MapType(T.StringType(), T.IntegerType())
    if not maps:
        return F.create_map().cast(typ)
    return (F.map_concat(*maps) if len(maps) > 1 else maps[0]).cast(typ)


def scl_map(filled: dict[str, Column], rs: RuleSet, order: list[str]) -> Column:
    """Map of ``scl_<c>`` -> (x - mu) / sigma; NULL where sigma is zero or undefined."""
    parts: list[Column] = []
    for c in order:
        if c not in rs.scaler or c not in filled:
            continue
        mu, sigma = rs.scaler[c]
        if mu is None or sigma is None or sigma == 0 or math.isnan(sigma):
            val = F.lit(None).cast("double")
        else:
            val = (filled[c].cast("double") - F.lit(mu)) / F.lit(sigma)
        parts += [F.lit(f"scl_{c}"), val]
    if not parts:
        return F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    return F.create_map(*parts).cast(T.MapType(T.StringType(), T.DoubleType()))


def apply_rules(df: DataFrame, rs: RuleSet, *, with_enc: bool = True, with_scl: bool = True) -> DataFrame:
    """Fill, then append ``enc`` and ``scl`` maps, in one projection.

    Rules for columns ``df`` lacks are skipped (see :meth:`RuleSet.missing_columns`);
    columns without a rule pass through unchanged. Fitted values enter the plan as
    literals, so applying needs no join and no extra pass.
    """
    types = dict(column_types(df))
    order = df.columns
    filled = {c: _fill_expr(c, types[c], rs) for c in order}
    cols = [filled[c].alias(c) for c in order]
    if with_enc:
        cols.append(enc_map(filled, types, rs, order).alias("enc"))
    if with_scl:
        cols.append(scl_map(filled, rs, order).alias("scl"))
    return df.select(*cols)
