"""Removal of multi-line passages that other documents hold as well.

A text is cut into chunks of whole lines where its content says so: a rolling hash
over pairs of line hashes marks a boundary wherever it is smaller than its two
neighbours. Lines added or removed elsewhere don't move these boundaries, so a
long shared passage is cut alike in every document. Every chunk has at least two
lines (a text of one line is one chunk and is left alone). Chunks that occur again settle
most of what is shared. A short passage may hold no whole chunk, and a long one has edges
outside its chunks, so every two neighbouring lines are looked up as well, but for those inside
a later copy of a chunk: they go with it. Passages, that is chunks and pairs, whose hash occurs
more than once are compared byte by byte with the first one, and lines of equal ones go.

Only hashes are grouped over all passages, with partial results per task. Texts are
dealt out by document once, for the comparison and for the removal; a passage that a
third of all documents share makes one row per document, which adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("doc_id", "tag")  # a document: its id and the hash of its text


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for every element of an array.

    A column that a lambda names may be replaced by its definition and computed anew for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def boundaries(lines: Column, marks: Column) -> Column:
    """First lines of all chunks but the first one; ``marks`` has the rolling hash at each line."""
    last = F.size(lines) - 2
    inner = F.filter(F.sequence(F.lit(2), last), lambda i: (F.get(marks, i) < F.get(marks, i - 1)) & (F.get(marks, i) < F.get(marks, i + 1)))
    return F.when(last >= 2, inner).otherwise(F.array().cast("array<int>"))


def line_chunks(text: Column) -> Column:
    """The ``lines`` of a text, and ``starts`` and ``ends`` of its chunks (lines counted from 0)."""

    def cut(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        marks = bind(hashes, lambda own: F.transform(own, lambda h, i: F.xxhash64(h, F.get(own, i + 1))))
        cuts = bind(marks, lambda own: boundaries(lines, own))
        return bind(cuts, lambda own: F.struct(lines.alias("lines"), F.concat(F.array(F.lit(0)), own).alias("starts"),
                                               F.concat(own, F.array(F.size(lines))).alias("ends")))

    return bind(F.split(text, "\n", -1), cut)


def passage_text(lines: Column, passage: Column) -> Column:
    return F.array_join(F.slice(lines, passage["start"] + 1, passage["end"] - passage["start"]), "\n")


def line_pairs(lines: Column) -> Column:
    """``start`` and ``end`` of every two neighbouring lines; blank lines between them belong to the pair."""
    filled = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    pairs = bind(filled, lambda own: F.transform(own, lambda i, k: F.struct(i.alias("start"), (F.get(own, k + 1) + 1).alias("end"))))
    return F.filter(pairs, lambda pair: pair["end"].isNotNull())


def hashed(lines: Column, passages: Column) -> Column:
    """``passages`` (start, end) with the ``hash`` of their text."""
    return F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.xxhash64(passage_text(lines, p)).alias("hash")))


def whole_chunks(chunks: Column) -> Column:
    """``start``, ``end`` and ``hash`` of each chunk of several lines."""
    spans = F.arrays_zip(chunks["starts"].alias("start"), chunks["ends"].alias("end"))
    return hashed(chunks["lines"], F.filter(spans, lambda chunk: chunk["end"] - chunk["start"] > 1))


def with_own(keyed: DataFrame, own: DataFrame, how: str) -> DataFrame:
    """``keyed`` joined with what ``own`` says about each document."""
    own = own.withColumnsRenamed({k: f"own_{k}" for k in KEY})
    return keyed.join(own, [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in KEY], how).drop(*[f"own_{k}" for k in KEY])


def place() -> Column:
    return F.struct(*KEY, "start", "end")


def repeated(found: DataFrame) -> DataFrame:
    """``hash, first``: the first place of each passage that has several."""
    groups = found.groupBy("hash").agg(F.min(place()).alias("first"), F.max(place()).alias("last"))
    return groups.filter(F.col("first") != F.col("last")).drop("last")


def passages(keyed: DataFrame) -> DataFrame:
    """``doc_id, tag, start, end, hash`` of all chunks of several lines, and of the pairs of lines outside later copies of chunks.

    Should two chunks share a hash by chance, the pairs of the later one aren't looked up, and its lines stay.
    """
    chunks = keyed.select(*KEY, F.explode(bind(line_chunks(F.col("row.text")), whole_chunks)).alias("p")).select(*KEY, "p.*")
    later = chunks.join(repeated(chunks), "hash").filter(place() != F.col("first"))
    copies = later.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("copies"))

    def outside(pair: Column) -> Column:
        return ~F.coalesce(F.exists("copies", lambda c: (c["start"] <= pair["start"]) & (pair["end"] <= c["end"])), F.lit(False))

    lines = bind(F.col("row"), lambda row: F.split(row["text"], "\n", -1))
    pairs = bind(lines, lambda own: hashed(own, F.filter(line_pairs(own), outside)))
    return chunks.unionByName(with_own(keyed, copies, "left").select(*KEY, F.explode(pairs).alias("p")).select(*KEY, "p.*"))


def repeated_lines(keyed: DataFrame) -> DataFrame:
    """Lines to remove from each document of ``keyed`` (doc_id, tag, row): ``doc_id, tag, gone`` with line numbers.

    The first of equal passages by doc_id, tag and position stays, also where the next one overlaps it.
    """
    found = passages(keyed)
    overlaps = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("tag") == F.col("first.tag")) & (F.col("first.end") > F.col("start"))
    member = F.struct("start", "end", "hash", (place() == F.col("first")).alias("is_first"), F.when(overlaps, F.col("first.end")).otherwise(F.col("start")).alias("begin"))
    members = found.join(repeated(found), "hash").groupBy(*KEY).agg(F.collect_set(member).alias("members"))
    joined = with_own(keyed, members, "inner")

    def held(own: Callable[[Column], Column]) -> DataFrame:
        # Binding the whole row keeps its columns, so that this join and the removal share one exchange of the texts.
        lines = bind(F.col("row"), lambda row: F.split(row["text"], "\n", -1))
        texts = bind(lines, lambda lines: F.transform(F.filter("members", own), lambda m: m.withField("bytes", passage_text(lines, m))))
        return joined.select(*KEY, F.explode(texts).alias("m")).select(*KEY, "m.*")

    # A document listed twice gives its first passages twice.
    firsts = held(lambda m: m["is_first"]).groupBy("hash").agg(F.min("bytes").alias("first_bytes"))
    equal = held(lambda m: ~m["is_first"]).join(firsts, "hash").filter(F.col("bytes") == F.col("first_bytes"))
    spans = equal.groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return spans.select(*KEY, F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["end"] - 1))).alias("gone"))


def remaining_lines(lines: Column, gone: Column) -> Column:
    """The lines whose numbers aren't in ``gone``."""
    kept = F.array_except(F.transform(lines, lambda _, i: i), gone)
    return F.transform(kept, lambda i: F.get(lines, i))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``row, kept`` per row of ``docs``: the row as a struct, and its ``text`` without repeated passages of several lines.

    ``kept`` also has ``n_lines`` of the text and how many were removed, ``n_removed``. Of passages with equal bytes the
    first one by doc_id stays, also within one document. A text from which nothing is removed stays as it is, NULL and
    empty ones too; one that is removed wholly becomes empty. Rows with the same doc_id and text are one document listed
    twice and are treated alike; a NULL doc_id sorts first.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("tag"), F.struct("*").alias("row"))
    gone = repeated_lines(keyed)
    joined = with_own(keyed, gone, "left")
    text = F.col("row.text")
    cleaned = bind(F.split(text, "\n", -1), lambda own: bind(remaining_lines(own, F.col("gone")), lambda lines: F.struct(
        F.array_join(lines, "\n").alias("text"), F.size(own).alias("n_lines"), (F.size(own) - F.size(lines)).alias("n_removed"))))
    same = F.struct(text.alias("text"), F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(0)).alias("n_lines"), F.lit(0).alias("n_removed"))
    return joined.select("row", F.when(F.col("gone").isNull(), same).otherwise(cleaned).alias("kept"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns and ``text`` less its repeated passages; rows left without text go."""
    cleaned = without_repeated_chunks(docs)
    # Exploding instead of filtering: a filter would be moved below the removal and repeat it.
    left = F.when((F.col("kept.n_removed") == 0) | (F.length(F.trim("kept.text")) > 0), F.array("kept.text")).otherwise(F.array().cast("array<string>"))
    return cleaned.select("row", F.explode(left).alias("left")).select(F.col("row").withField("text", F.col("left")).alias("row")).select("row.*")
