"""Toxicity classifier: a small convolutional text network, trained and applied with numpy.

Words are hashed into an embedding table, each with its first four and six bytes
so that the endings of a word share what its stem has learnt. Filters over one,
two and three words slide along the text, and each keeps its largest response wherever it occurs, so
a single insult in a long document counts as much as in a short one. A logistic
layer turns the responses into a score. Scores depend on the text alone; how high
a score must be for a rejection is calibrated per language.

Training reads a bounded sample of labelled rows. Scoring is one pass over whole
texts without a shuffle, and the model is a few megabytes whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.words import Words, beginnings, text_slices

STEMS = (4, 6)  # bytes of a word's beginning that are embedded beside the whole word
BUCKET_BITS, DIMS, FILTERS, WIDTHS = 15, 8, 8, (1, 2, 3)
GAP = max(WIDTHS) - 1  # blank tokens after each text, so that no filter reaches into the next one
THRESHOLDS = (0.2, 0.8)  # range of the calibrated thresholds
PARAMETERS = ("embedding", *[f"filter{w}" for w in WIDTHS], "bias", "weights", "offset")


@dataclass
class ToxicityModel:
    """The network's arrays by name, the threshold of each calibrated language and that of all others."""

    arrays: dict[str, np.ndarray]
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def responses(self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Largest response of every filter in each text ``tokens[starts:ends]``."""
        vectors = embed(self.arrays["embedding"], tokens)
        bounds = np.stack([starts, ends], 1).ravel()
        return np.concatenate([np.maximum.reduceat(convolve(vectors, self.arrays[f"filter{w}"]), bounds)[::2] for w in WIDTHS], 1)

    def scores(self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(tokens, starts, ends) + self.arrays["bias"], 0)
        return 1 / (1 + np.exp(-(pooled @ self.arrays["weights"] + self.arrays["offset"]).astype(np.float64)))


def embed(embedding: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A word's vector: the sum of the rows of the word and of its beginnings."""
    return sum(embedding[tokens[:, k]] for k in range(1, tokens.shape[1])) + embedding[tokens[:, 0]]


def convolve(vectors: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Responses of filters (width, dims, filters) at every token; windows past the end see blanks only."""
    out = vectors @ kernel[0]
    for k in range(1, len(kernel)):
        out[:-k] += vectors[k:] @ kernel[k]
    return out


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of each text's words with blanks (row 0) between texts, and where each text starts and ends.

    A text without words is one blank.
    """
    sizes = np.diff(words.first)
    spans = np.maximum(sizes, 1)
    starts = np.concatenate([[0], np.cumsum(spans + GAP)])
    tokens = np.zeros((starts[-1] + 1, 1 + len(STEMS)), np.int32)
    at = np.arange(len(words.hashes)) + np.repeat(starts[:-1] - words.first[:-1], sizes)
    for k, hashes in enumerate([words.hashes, *[beginnings(words, size) for size in STEMS]]):
        tokens[at, k] = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) | 1
    return tokens, starts[:-1], starts[:-1] + spans


def train_network(texts: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ToxicityModel:
    """Fit the network to texts (arrays of embedding rows) by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    arrays = {"embedding": rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMS))} | {f"filter{w}": rng.normal(0, 0.3, (w, DIMS, FILTERS)) for w in WIDTHS}
    arrays |= {"bias": np.zeros(FILTERS * len(WIDTHS)), "weights": rng.normal(0, 0.3, FILTERS * len(WIDTHS)), "offset": np.zeros(1)}
    arrays = {k: v.astype(np.float32) for k, v in arrays.items()}
    arrays["embedding"][0] = 0
    model, step = ToxicityModel(arrays), 0
    first, second = ({k: np.zeros_like(v) for k, v in arrays.items()} for _ in range(2))
    blank = np.zeros((GAP + 1, 1 + len(STEMS)), np.int32)
    for _ in range(-(-steps * batch // max(1, len(texts))) if texts else 0):
        order = rng.permutation(len(texts))
        for rows in np.split(order, range(batch, len(order), batch)):
            grads = {k: np.zeros_like(v) for k, v in arrays.items()}
            peaks, pooled = [], np.zeros((len(rows), FILTERS * len(WIDTHS)), np.float32)
            for i, row in enumerate(rows):
                tokens = np.concatenate([texts[row], blank])
                vectors = embed(arrays["embedding"], tokens)
                for j, w in enumerate(WIDTHS):
                    response = convolve(vectors, arrays[f"filter{w}"])[: max(1, len(texts[row]))]
                    peak = response.argmax(0)
                    pooled[i, j * FILTERS : (j + 1) * FILTERS] = response[peak, np.arange(FILTERS)]
                    peaks.append(tokens[peak[:, None] + np.arange(w)])
            active = np.maximum(pooled + arrays["bias"], 0)
            error = (1 / (1 + np.exp(-(active @ arrays["weights"] + arrays["offset"]))) - labels[rows]) / len(rows)
            grads["weights"], grads["offset"] = active.T @ error, error.sum(keepdims=True)
            back = error[:, None] * arrays["weights"] * (active > 0)
            grads["bias"] = back.sum(0)
            # Only the window that gave a filter's largest response has a gradient.
            for k, seen in enumerate(peaks):
                i, j = divmod(k, len(WIDTHS))
                w, share = WIDTHS[j], back[i, j * FILTERS : (j + 1) * FILTERS]
                kernel = arrays[f"filter{w}"]
                grads[f"filter{w}"] += np.einsum("fwsd,f->wdf", arrays["embedding"][seen], share)
                np.add.at(grads["embedding"], seen, np.einsum("wdf,f->fwd", kernel, share)[:, :, None])
            grads["embedding"][0] = 0
            step += 1
            for name in PARAMETERS:
                grad = grads[name].astype(np.float32)
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.001 * (grad * grad - second[name])
                scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                arrays[name] -= scale * first[name] / (np.sqrt(second[name]) + 1e-8)
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray, rows: np.ndarray | int = 1) -> float:
    """The threshold of highest F1 within :data:`THRESHOLDS`; where the classes leave a gap, its middle.

    Each entry stands for ``rows`` rows.
    """
    order, rows = np.argsort(-scores, kind="stable"), np.broadcast_to(rows, len(scores))
    scores, hits, all_rows = scores[order], np.cumsum((labels * rows)[order]), np.cumsum(rows[order])
    f1 = 2 * hits / (all_rows + hits[-1])
    f1[:-1][scores[1:] == scores[:-1]] = -1  # a threshold can't part equal scores
    k = int(f1.argmax())
    return float(np.clip((scores[k] + (scores[k + 1] if k + 1 < len(scores) else 0)) / 2, *THRESHOLDS))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def only_calibrates(doc_id: Column) -> Column:
    """An eighth of all documents, which set thresholds but don't train the network."""
    return F.pmod(F.xxhash64(doc_id, F.lit("calibration")), F.lit(8)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, max_words: int) -> list:
    """Up to ``max_rows`` labelled rows of each class, picked by a hash of the id: (toxic, embedding rows)."""
    picked = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(picked[0].union(picked[1]), "doc_id")

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for begin, end, words in text_slices(batch["text"], plain=True):
                flat, starts, ends = tokens_of(words)
                rows += [flat[a:b].tobytes() if b - a <= max_words else None for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"].cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "toxic", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sampled = texts.mapInArrow(tokens, f"doc_id {kind}, toxic int, tokens binary").filter("tokens is not null")
    return sorted(sampled.collect(), key=lambda r: (r["doc_id"], r["tokens"]))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_words: int = 4000, min_positives: int = 20) -> ToxicityModel:
    """Train on labelled documents outside the held-out fifth and calibrate the thresholds.

    The network learns from at most ``max_rows`` documents of each class with up to ``max_words`` words each. Thresholds
    come from all labelled documents of another eighth, whatever their number and length; languages with fewer than
    ``min_positives`` toxic documents there share one threshold. Without examples of both classes the model finds
    nothing toxic.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = labelled_sample(docs, labels.filter(~only_calibrates(F.col("doc_id"))), max_rows, max_words)
    toxic = np.array([r["toxic"] for r in rows], np.float32)
    if len(set(toxic.tolist())) < 2:
        model = train_network([], np.zeros(0, np.float32))
        model.arrays["weights"][:], model.arrays["offset"][:] = 0, -5
        return model
    model = train_network([np.frombuffer(r["tokens"], np.int32).reshape(-1, 1 + len(STEMS)) for r in rows], toxic)
    counts = calibration_counts(model, docs, labels.filter(only_calibrates(F.col("doc_id"))))
    langs, toxic, scores, n = (np.array([r[k] for r in counts]) for k in ("lang", "toxic", "score", "n"))
    if (toxic * n).sum():
        model.default_threshold = best_threshold(scores, toxic, n)
    for lang in sorted(set(langs)):
        own = langs == lang
        if lang and (toxic * n)[own].sum() >= min_positives:
            model.thresholds[lang] = best_threshold(scores[own], toxic[own], n[own])
    return model


def calibration_counts(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> list:
    """Rows by language, label and score, rounded to thousandths: few, however many documents are scored."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["toxic"].cast(pa.int32()), pa.array(text_scores(model, batch["text"]).round(3))], ["lang", "toxic", "score"])

    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").join(labels, "doc_id")
    return rows.mapInArrow(score, "lang string, toxic int, score double").groupBy("lang", "toxic", "score").agg(F.count(F.lit(1)).alias("n")).orderBy("lang", "toxic", "score").collect()


def text_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Score of each text; 0 without words."""
    parts = [np.zeros(0)]
    for _, _, words in text_slices(texts, plain=True):
        parts.append(np.where(np.diff(words.first) > 0, model.scores(*tokens_of(words)), 0.0))
    return np.concatenate(parts)


def lang_thresholds(model: ToxicityModel, langs: pa.Array) -> np.ndarray:
    return np.array([model.thresholds.get(lang, model.default_threshold) for lang in langs.to_pylist()])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted, rejected`` for every row of ``docs`` (doc_id, text, lang).

    ``predicted`` is 1 from a score of 0.5 on; ``rejected`` applies the threshold of the row's language. A NULL text
    counts as empty; texts without words score 0; a NULL or unknown language has the common threshold.
    Repeated rows are scored alike; other columns are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores), pa.array(scores >= lang_thresholds(model, batch["lang"]))],
                                             ["doc_id", "held_out", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text", "lang")
    scored = rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, rejected boolean")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` below their language's threshold, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(model, batch["text"])
            yield batch.filter(pa.array(scores < lang_thresholds(model, batch["lang"])))

    return docs.mapInArrow(keep, docs.schema)
