"""Text quality by supervised subword embeddings: hashed words and character n-grams, averaged per document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import training_sample
from marketlens.llm.merges import spread
from marketlens.llm.shingles import mix, word_hashes
from marketlens.llm.text_blocks import binary_array, map_texts

#: Rows of the embedding table; words and n-grams share them by their hash.
BUCKETS = 2**16
NGRAMS = (3, 5)

_CODES = {n: mix(np.arange(256 * n, dtype=np.uint64).reshape(n, 256) + np.uint64(1000 * n)).astype(np.uint32)
          for n in NGRAMS}


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature, text after text, and where each text begins in them.

    A word that repeats the one before it counts as "a repeated word", whichever it is.
    """
    words, first = word_hashes(data, offsets)
    again = np.append(False, words[1:] == words[:-1])[:len(words)]
    again[first[:-1][first[:-1] < len(words)]] = False
    words = np.where(again, np.uint64(0), words)
    yield (words % np.uint64(BUCKETS)).astype(np.int64), first
    size = np.diff(offsets)
    for n in NGRAMS:
        codes = np.zeros(max(len(data) - n + 1, 0), np.uint32)
        for k in range(n):
            codes ^= _CODES[n][k][data[k:len(codes) + k]]
        count = np.maximum(size - n + 1, 0)
        inside = codes if len(size) == 1 else codes[spread(count, offsets[:-1])]
        yield (inside & np.uint32(BUCKETS - 1)).astype(np.int64), np.append(0, np.cumsum(count))


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the score: its embedding seen along the direction between both outputs."""

    effects: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is good: softmax over the mean embedding, each kind of feature weighing alike."""
        total = np.zeros(len(offsets) - 1)
        for buckets, first in _features(data, offsets):
            sums = np.append(0, np.cumsum(self.effects[buckets], dtype=np.float64))
            total += (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-(total / (1 + len(NGRAMS)) + self.bias)))


def train_embeddings(features: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, dimensions: int = 8,
                     epochs: int = 8, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over documents given as (buckets, share of each bucket)."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions))
    output = random.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    good = np.asarray(good, int)
    weight = len(good) / np.maximum(2 * np.bincount(good, minlength=2), 1)
    steps = epochs * len(good)
    for step, row in enumerate(np.concatenate([random.permutation(len(good)) for _ in range(epochs)])):
        buckets, share = features[row]
        mean = share @ vectors[buckets]
        z = mean @ output + bias
        p = np.exp(z - z.max())
        p /= p.sum()
        p[good[row]] -= 1
        error = p * min(weight[good[row]], 5) * rate * (1 - step / steps)
        # Features share the document's step in proportion; scaling by their number keeps rare ones learning.
        vectors[buckets] -= np.outer(share * min(len(buckets), 50), output @ error)
        output -= np.outer(mean, error)
        bias -= error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> QualityModel:
    """Train on about ``max_rows`` labelled documents at most, inside one task.

    Tasks reduce the sampled documents to their feature shares; only the trained effects, whose size
    is fixed, return to the caller.  Without labels every text scores one half.
    """
    sample = training_sample(docs, labels, "quality", max_rows)

    def shares(columns, data, offsets):
        kinds = list(_features(data, offsets))
        found = []
        for i in range(len(offsets) - 1):
            own = [b[f[i]:f[i + 1]] for b, f in kinds]
            buckets, at = np.unique(np.concatenate(own), return_inverse=True)
            weight = np.concatenate([np.full(len(b), 1 / max(len(b), 1) / len(kinds)) for b in own])
            found.append((buckets, np.bincount(at, weights=weight, minlength=len(buckets))))
        bounds = np.append(0, np.cumsum([len(b) for b, _ in found]))
        buckets = np.concatenate([b for b, _ in found]).astype("<u4")
        part = np.concatenate([share for _, share in found]).astype("<f4")
        return {"quality": columns["quality"], "buckets": binary_array(buckets, bounds), "part": binary_array(part, bounds)}

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, features = [], []
        for batch in batches:
            good += batch.column("quality").to_pylist()
            features += [(np.frombuffer(b.as_py(), "<u4"), np.frombuffer(p.as_py(), "<f4"))
                         for b, p in zip(batch.column("buckets"), batch.column("part"))]
        if good:
            model = train_embeddings(features, np.array(good))
            yield pa.RecordBatch.from_pydict({"effects": [model.effects.tobytes()], "bias": [model.bias]})

    reduced = map_texts(sample, shares, "quality int, buckets binary, part binary", carry=("doc_id", "quality"))
    row = reduced.repartition(1).mapInArrow(train, "effects binary, bias double").first()
    if row is None:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return QualityModel(np.frombuffer(row["effects"], np.float32), row["bias"])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    A null or empty text has no features and gets the score of the bias alone; rows repeated in full
    are scored each; an empty table gives no rows; other columns are ignored.
    """
    def score(ids, data, offsets):
        return {"doc_id": ids, "score": model.scores(data, offsets)}

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), score, "doc_id long, score double")
