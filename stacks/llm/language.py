"""Language identification by averaged subword embeddings and a linear softmax.

Runs of three and four bytes are hashed to a table of embeddings; a text is
the average of its runs.  The model is trained by stochastic gradient
descent on a bounded sample of labelled documents, and its scores are
calibrated on a held-back part of that sample, which also sets the score
below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacks.llm.words import text_slices

BUCKETS, SIZE = 1 << 13, 16
#: The model is fitted on about this many labelled documents for each language, and this many in all at most.
SAMPLE_PER_LANGUAGE, SAMPLE_ROWS = 600, 6_000
#: The model learns the most common languages, up to this many, so that each has at least twenty documents of the sample.
MOST_LANGUAGES = 300
#: Bytes of one text looked up at once.
PIECE = 1 << 20
UNDETERMINED = "und"
#: The quantile of the scores of correctly labelled texts in calibration that sets the rejection score.
REJECTED_SHARE = 0.01

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:128] = 32
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)


def _buckets(data: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """The bucket of each run of ``n`` bytes; runs that leave their text get the spare last one."""
    codes = _PLAIN[data]
    value = np.full(len(codes), n, dtype=np.uint32)
    for k in range(n):
        value *= np.uint32(0x01000193)
        value[: len(codes) - k] ^= codes[k:]
    value *= np.uint32(0x9E3779B1)
    value >>= np.uint32(32 - 13)
    for k in range(1, n):
        out = bounds[1:] - k
        value[out[out >= bounds[:-1]]] = BUCKETS
    return value


def _histogram(data: np.ndarray, n: int) -> np.ndarray:
    """How many runs of ``n`` bytes of one text fall into each bucket."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data), PIECE):
        piece = data[at: at + PIECE + n - 1]
        total += np.bincount(_buckets(piece, np.array([0, len(piece)]), n), minlength=BUCKETS + 1)[:-1]
    return total


@dataclass
class LanguageModel:
    """Scores per bucket for each language, and how to read them."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text."""
        names, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        if not self.languages:
            return names, scores
        for row, data, bounds in text_slices(column):
            logits = np.tile(self.bias.astype(np.float64), (len(bounds) - 1, 1))
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                for n in (3, 4):
                    if len(bounds) == 2:
                        runs = _histogram(data, n) @ self.table[:-1].astype(np.float64)
                    else:
                        runs = np.add.reduceat(self.table[_buckets(data, bounds, n)], bounds[full], axis=0, dtype=np.float64)
                    logits[full] += runs / (2 * np.maximum(np.diff(bounds)[full] - n + 1, 1))[:, None]
            share = softmax(self.sharpness * logits)
            letters = np.zeros(len(data) + 1, np.int64)
            np.cumsum((_PLAIN[data] != 32) & (data < 128), out=letters[1:])
            plain = letters[bounds[1:]] > letters[bounds[:-1]]
            for i in full.tolist():
                if plain[i] or any(c.isalpha() for c in column[row + i].as_py()):
                    best = int(share[i].argmax())
                    names[row + i], scores[row + i] = self.languages[best], share[i, best]
        return names, scores


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, seed: int = 5) -> LanguageModel:
    """Fit a model on ``labelled``, with the columns text and lang.

    Rows without a text or a label are left out.  Without any usable row the
    model knows no language and every prediction is ``und``.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros(0), 1.0, 0.0)
    each = min(SAMPLE_PER_LANGUAGE, SAMPLE_ROWS // len(counts))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    picked = rows.where(draw < F.coalesce(F.try_element_at(shares, F.col("lang")), F.lit(0.0))).limit(2 * SAMPLE_ROWS)
    found = picked.mapInArrow(_features, "lang string, buckets array<int>, weights array<float>").toArrow()
    x = np.zeros((found.num_rows, BUCKETS), dtype=np.float32)
    for i, (buckets, weights) in enumerate(zip(found.column("buckets"), found.column("weights"))):
        x[i, buckets.values.to_numpy()] = weights.values.to_numpy()
    languages = sorted(set(found.column("lang").to_pylist()))
    y = np.searchsorted(languages, found.column("lang").to_pylist())
    return fit(x, y, languages, seed)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average over a text's runs, as its non-zero buckets."""
    for batch in batches:
        buckets, weights = [], []
        for _, data, bounds in text_slices(batch.column("text")):
            for a, b in zip(bounds[:-1], bounds[1:]):
                total = sum(_histogram(data[a:b], n) / (2 * max(b - a - n + 1, 1)) for n in (3, 4)).astype(np.float32)
                some = np.flatnonzero(total)
                buckets.append(some.astype(np.int32))
                weights.append(total[some])
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))],
                                         names=["lang", "buckets", "weights"])


def fit(x: np.ndarray, y: np.ndarray, languages: list[str], seed: int, epochs: int = 12, rate: float = 30.0) -> LanguageModel:
    """Train embeddings and softmax; calibrate and set the rejection score on every fifth row."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, used = (order[::5], np.setdiff1d(order, order[::5])) if len(x) >= 50 else (order, order)
    embed = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    weight, bias = rng.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            batch = x[rows]
            hidden = batch @ embed
            error = softmax(hidden @ weight + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weight.T
            weight -= 0.1 * step * (hidden.T @ error)
            bias -= 0.01 * step * error.sum(0)
            embed -= step * (batch.T @ back)
    table = np.vstack([embed @ weight, np.zeros((1, len(languages)), np.float32)])
    logits = x[held] @ table[:-1] + bias
    loss = lambda t: -np.log(softmax(t * logits)[np.arange(len(held)), y[held]] + 1e-12).mean()
    sharpness = min(np.geomspace(0.25, 64, 33), key=loss)
    share = softmax(sharpness * logits.astype(np.float64))
    right = share.max(1)[share.argmax(1) == y[held]]
    least = _least(right)
    return LanguageModel(languages, table, bias, float(sharpness), least)


def _least(right: np.ndarray) -> float:
    """Half the odds of the low quantile of ``right``, the scores of correct labels.

    Too few of them can't tell that quantile; then half of the lowest score
    holds, which rejects hardly anything.
    """
    if len(right) * REJECTED_SHARE < 1:
        return min(0.5, float(right.min()) / 2) if len(right) else 0.0
    low = min(float(np.quantile(right, REJECTED_SHARE)), 1 - 1e-12)
    return low / (2 - low)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0 and is
    rejected, as is one that scores well below all but the lowest hundredth of
    what the model got right in calibration.  Only ``text`` is looked at; columns with the added names
    are replaced.
    """
    found = "struct<lang_pred:string,score:double,rejected:boolean>"

    @F.arrow_udf(found)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = model.predict(texts)
            rejected = (np.array(names) == UNDETERMINED) | (scores < model.least)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], names=["lang_pred", "score", "rejected"])

    docs = docs.drop("lang_pred", "score", "rejected", "_found")
    return docs.withColumn("_found", read(F.col("text").cast("string"))).select(*docs.columns, "_found.*")
