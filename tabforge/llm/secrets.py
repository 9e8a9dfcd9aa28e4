"""Secret scan: credential patterns, and random-looking strings found by sliding-window entropy.

Everything is a DataFrame expression on one row, so the scan is a single pass
without a shuffle. A text is first tested against each pattern; only texts that
match pay for the positions, which follow from the lengths of the matches and of
the pieces between them.

Random strings that no pattern names show in their entropy: a window moves over
each long unbroken string, and the counts of its characters are updated by the
one that enters and the one that leaves. What a window's entropy must reach
depends on the characters the string is made of. Strings on the allow list, such
as plain words, numbers and UUIDs, are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (kind, pattern, its value group, least characters of the value); in the order that breaks ties.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
WINDOW = 20  # characters over which entropy is measured
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW
# (characters of the whole string, bits per character that a window must reach); the first class that fits decides.
# Of random strings of digits and letters of one case, 98 in 100 have a window of 3.4 bits.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.1), (r"^[A-Z2-7=]+$", 3.4), (r"^[a-z0-9]+$", 3.4), (r"^[A-Z0-9]+$", 3.4), (r"^[A-Za-z0-9+/_=-]+$", 3.9))
ALLOWED = (
    r"^[A-Za-z]+$",  # words
    r"^[0-9_=/+-]+$",  # numbers, dates, rulers
    r"^[A-Za-z]++(?:[_/-][A-Za-z]++)++[0-9]*$",  # compound names and paths; possessive, or a long one would overflow the stack
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def match_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose value has ``least`` characters; positions count code points from 0."""
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda whole, value: F.struct(whole.alias("whole"), value.alias("value")))
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def add(done: Column, step: Column) -> Column:
        start, size = done["at"] + step["gap"], F.coalesce(F.length(step["match"]["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + size).alias("end"), F.lit(kind).alias("kind"),
                        step["match"]["value"].alias("value"))
        kept = F.when(F.length(step["match"]["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + size).alias("at"), kept.cast(SPANS).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def hot_range(value: Column, bits: Column) -> Column:
    """``(first, last)`` end of the windows of ``value`` whose Shannon entropy reaches ``bits``; NULLs if none does.

    The entropy of a window of W characters is ``log2 W - sum(c log2 c) / W`` over its character counts ``c``. The
    sum changes only by the counts of the character that leaves and the one that enters.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.split(value, ""), F.ascii)

    def slide(done: Column, code: Column) -> Column:
        old = F.when(done["n"] >= WINDOW, F.get(done["window"], F.lit(0)))
        left = F.get(done["counts"], old)
        less = F.coalesce(F.get(terms, left) - F.get(terms, left - 1), F.lit(0.0))
        entered = F.get(done["counts"], code) - F.when(old == code, 1).otherwise(0)
        total = done["total"] - less + F.get(terms, entered + 1) - F.get(terms, entered)
        counts = F.transform(done["counts"], lambda c, k: c + (k == code).cast("int") - F.coalesce((k == old).cast("int"), F.lit(0)))
        window = F.concat(F.slice(done["window"], F.when(old.isNull(), 1).otherwise(2), WINDOW), F.array(code))
        n = done["n"] + 1
        hot = (n >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= bits)
        return F.struct(n.alias("n"), total.alias("total"), counts.alias("counts"), window.alias("window"),
                        F.when(hot & done["first"].isNull(), n).otherwise(done["first"]).alias("first"),
                        F.when(hot, n).otherwise(done["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("total"), F.array_repeat(F.lit(0), 128).alias("counts"),
                     F.array().cast("array<int>").alias("window"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(codes, start, slide, lambda done: F.struct(done["first"].alias("first"), done["last"].alias("last")))


def entropy_spans(candidates: Column, known: Column) -> Column:
    """The random-looking part of each candidate that neither the allow list nor a known span covers."""
    allowed = "|".join(f"(?:{p})" for p in ALLOWED)

    def outside(span: Column) -> Column:
        return ~span["value"].rlike(allowed) & ~F.exists(known, lambda k: (k["start"] < span["end"]) & (k["end"] > span["start"]))

    def bits(value: Column) -> Column:
        out = F.lit(None).cast("double")
        for pattern, least in reversed(CLASSES):
            out = F.when(value.rlike(pattern), least).otherwise(out)
        return out

    ranged = F.transform(F.filter(candidates, outside), lambda s: F.struct(s.alias("span"), hot_range(s["value"], bits(s["value"])).alias("hot")))
    return F.transform(F.filter(ranged, lambda r: r["hot"]["first"].isNotNull()), lambda r: F.struct(
        (r["span"]["start"] + r["hot"]["first"] - WINDOW).alias("start"), r["span"]["rank"].alias("rank"),
        (r["span"]["start"] + r["hot"]["last"]).alias("end"), r["span"]["kind"].alias("kind"), r["span"]["value"].alias("value")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, known, random`` for every row of ``docs`` (doc_id, text): the spans that patterns and entropy find.

    A span has start, end (exclusive, in code points), kind and value. A NULL or empty text has no spans; repeated
    rows are scanned alike; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[match_spans(text, kind, rank, pattern, group, least) for rank, (kind, pattern, group, least) in enumerate(PATTERNS)])
    candidates = match_spans(text, "entropy", len(PATTERNS), CANDIDATE, 0, WINDOW)
    found = docs.select("doc_id", known.alias("known"), candidates.alias("candidates"))
    return found.select("doc_id", "known", entropy_spans(F.col("candidates"), F.col("known")).alias("random"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern spans, and the list of all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(docs)
    return found.select("doc_id", *[count(kind) for kind, *_ in PATTERNS], F.size("random").cast("long").alias("n_entropy"),
                        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                        span_list(F.concat("known", "random")).alias("spans"))
