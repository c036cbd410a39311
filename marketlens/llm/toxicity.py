"""Toxicity of whole texts: a weighted lexicon, matched after undoing disguises, against the text's length."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import training_sample
from marketlens.llm.text_blocks import filter_texts, map_texts

#: Word beginnings that insult people, with their weights; fitting adds those of the corpus's own languages.
INSULTS = {
    "asshole": 3.0, "bastard": 2.0, "bitch": 3.0, "clown": 1.0, "cretin": 2.0, "disgusting": 1.0, "dumbass": 3.0,
    "fuck": 3.0, "idiot": 2.0, "imbecile": 2.0, "loser": 2.0, "moron": 2.0, "pathetic": 1.0, "scum": 2.0,
    "shithead": 3.0, "stupid": 1.0, "trash": 1.0, "vermin": 2.0, "whore": 3.0, "worthless": 1.0,
}

#: Phrases in which these words insult nobody.
EXCEPTIONS = ("clown fish", "clownfish", "disgusting smell", "loser bracket", "pathetic fallacy", "pond scum",
              "trash bag", "trash bin", "trash can", "worthless check")

#: Letters of other alphabets, digits and signs that stand in for Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ß": "s", "ø": "o", "ł": "l", "đ": "d",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}

_OTHER_LETTER = 1


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """For every code point its plain lower-case Latin letter, a blank, or a mark for other letters."""
    table = np.full(0x110000, ord(" "), np.uint8)
    for code in range(0x20, 0x30000):
        character = chr(code).lower()[0]
        plain = LOOKALIKES.get(character) or unicodedata.normalize("NFKD", character)[0].lower()
        plain = LOOKALIKES.get(plain, plain)
        if "a" <= plain <= "z":
            table[code] = ord(plain)
        elif unicodedata.category(character)[0] in "LM":
            table[code] = _OTHER_LETTER
    return table


def folded(data: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
    """Each text in plain lower-case letters, all else blanks, with a blank on either side."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    plain = _folding()[points].tobytes().decode("latin-1")
    return (f" {plain[a:b]} " for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted word beginnings, harmless phrases, and the line that turns a density into a probability."""

    lexicon: tuple[tuple[str, float], ...] = tuple(sorted(INSULTS.items()))
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 4.0

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * density)))


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, weight in lexicon:
        automaton.add_word(f" {word}", (len(word), weight))
    for phrase in exceptions:
        automaton.add_word(f" {phrase}", (len(phrase), 0.0))
    automaton.make_automaton()
    return automaton


def weight_density(text: str, model: ToxicityModel) -> float:
    """Log of the lexicon weight per thousand words of a folded text; each word counts once, by its heaviest entry."""
    hits: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in _automaton(model.lexicon, model.exceptions).iter(text):
        start = end - length + 1
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            harmless.append((start, end))
    if not hits:
        return 0.0
    total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in harmless))
    return math.log1p(1000 * total / max(len(text.split()), 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_entries: int = 2_000,
                 evidence: float = 15.0) -> ToxicityModel:
    """Learn further lexicon entries and the probability line from labelled documents.

    Reads about ``max_rows`` labelled documents at most (see :func:`training_sample`).  A word
    beginning of 4 to 9 letters becomes an entry if its log-likelihood gain for toxic texts exceeds
    ``evidence``; of beginnings that cover each other the strongest stays, at most ``max_entries``
    in all.  Built-in entries get the weights that the sample shows, and those that clean
    texts use as well are left out.  Without labels of both kinds the built-in model is returned.
    """
    sample = training_sample(docs, labels, "toxic", max_rows)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel()

    def beginnings(columns, data, offsets):
        counts = (Counter(), Counter())
        for toxic, text in zip(columns["toxic"].to_pylist(), folded(data, offsets)):
            counts[toxic].update({word[:n] for word in set(text.split()) for n in range(4, min(len(word), 9) + 1)})
        names = list(counts[0] | counts[1])
        return {"beginning": pa.array(names, pa.string()), "clean": pa.array([counts[0][n] for n in names], pa.int64()),
                "toxic": pa.array([counts[1][n] for n in names], pa.int64())}

    counted = map_texts(sample, beginnings, "beginning string, clean long, toxic long", carry=("doc_id", "toxic"))
    counted = counted.groupBy("beginning").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    known = {row["beginning"]: row for row in counted.where(F.col("beginning").isin([w[:9] for w in INSULTS])).collect()}
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(rate / F.lit(n_toxic / (n_toxic + n_clean)))
    strong = counted.where((F.col("toxic") >= 3) & (rate > 0.5)).withColumn("gain", gain).where(F.col("gain") > evidence)
    best = strong.orderBy(F.desc("gain"), F.desc(F.length("beginning")), "beginning").limit(4 * max_entries).collect()

    def weight(row) -> float:
        ratio = (row["toxic"] + 0.5) / n_toxic / ((row["clean"] + 0.5) / n_clean)
        return round(min(math.log(ratio), 5.0), 2)

    # The corpus corrects the built-in weights of words it uses; one that clean texts use as well is no insult there.
    entries = {word: weight(known[word[:9]]) if word[:9] in known else prior for word, prior in INSULTS.items()}
    entries = {word: value for word, value in entries.items() if value >= 1}
    for row in best:
        name = row["beginning"]
        if len(entries) < max_entries and not any(name.startswith(e) or e.startswith(name) for e in entries):
            entries[name] = weight(row)
    model = ToxicityModel(lexicon=tuple(sorted(entries.items())))

    def densities(columns, data, offsets):
        return {"toxic": columns["toxic"], "density": [weight_density(t, model) for t in folded(data, offsets)]}

    rows = map_texts(sample, densities, "toxic int, density double", carry=("doc_id", "toxic")).toPandas()
    intercept, slope = _logistic_line(rows["density"].to_numpy(), rows["toxic"].to_numpy())
    return ToxicityModel(model.lexicon, model.exceptions, intercept, slope)


def _logistic_line(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton's method."""
    design, beta = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (y - p) - ridge * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    Texts are folded to plain lower-case Latin letters first, so look-alike letters and digits do
    not hide a word.  A null or empty text has nothing toxic and gets the lowest score; rows
    repeated in full are scored each; an empty table gives no rows; other columns are ignored.
    """
    def score(ids, data, offsets):
        return {"doc_id": ids, "score": _scores(model, data, offsets)}

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return filter_texts(docs, lambda data, offsets: _scores(model, data, offsets) < threshold)


def _scores(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return model.probability(np.array([weight_density(text, model) for text in folded(data, offsets)], float))
