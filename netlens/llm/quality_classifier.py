"""Quality scores from document statistics by random Fourier features.

A dozen statistics describe each text. Random cosines of them approximate a
Gaussian kernel, so ridge regression on the cosines learns curved boundaries at
the price of a linear fit: every partition sums its normal equations, and only
those sums, of fixed size, are put together. Isotonic regression on labelled
documents that the fit hasn't seen turns raw scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.storage import stored

COSINES = 192
SEED = 7
RIDGE = 1.0
#: Kernel width, in standard deviations of a statistic.
WIDTH = 4.0
#: Labelled documents are dealt to so many folds: one is held out, one calibrates.
FOLDS = 5
BINS = 500
THRESHOLD = 0.3
STATISTICS = ("words", "length", "symbols", "bars", "marks", "upper", "digits", "unique", "twice", "lines", "again", "accents")
_LETTERS = re.compile(r"[^\W\d_]")


def statistics(text: str | None) -> list[float]:
    """Fixed-size description of a text; all but the first are shares or means, steadied for short ones."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, unique = len(words), len(set(words))
    pairs = set(zip(words, words[1:]))
    per_word = lambda count: float(np.log1p(count / (n + 3)))
    return [
        float(np.log1p(n)), (sum(map(len, words)) + 15) / (n + 3), per_word(sum(map(text.count, "#*$%&<>^~"))), per_word(text.count("|")),
        per_word(text.count("!") + text.count("?")), per_word(sum(map(str.isupper, words))), per_word(sum(any("0" <= c <= "9" for c in w) for w in words) if any(d in text for d in "0123456789") else 0),
        (unique + 3) / (n + 3), (len(pairs) + 3) / (max(0, n - 1) + 3), (len(set(lines)) + 3) / (len(lines) + 3),
        per_word(sum(a == b for a, b in zip(words, words[1:]))), per_word(len(text.encode()) - len(text)),
    ]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of every whole text; a null text is empty."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([statistics(t) for t in batch], dtype=object)

    return docs.select("doc_id", F.pandas_udf(run, "array<double>")("text").alias("x"))


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold, from the checksum of its id; 0 is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS, F.lit(0))


class Cosines:
    """Random Fourier features of standardised statistics, with a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        draw = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.maximum(spread, 1e-3)
        self.turns = draw.normal(size=(len(mean), COSINES)) / WIDTH
        self.shift = draw.uniform(0, 2 * np.pi, COSINES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.cos(z @ self.turns + self.shift) * np.sqrt(2 / COSINES)])


def _fit(labelled: DataFrame) -> tuple[Cosines, np.ndarray]:
    """Ridge weights from (x, label)."""
    moments = labelled.agg(*(f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    moments = np.array([m or 0.0 for m in moments])
    features = Cosines(*np.split(moments, 2))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            if len(batch):
                z = features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    parts = labelled.mapInPandas(sums, "row int, sums array<double>").select("row", F.posexplode("sums"))
    system = np.zeros((COSINES + 1, COSINES + 2))
    for row, column, value in parts.groupBy("row", "pos").agg(F.sum("col")).collect():  # fixed size
        system[row, column] = value
    penalty = RIDGE * np.eye(COSINES + 1) * (np.arange(COSINES + 1) > 0)
    penalty[0, 0] = 1e-9
    return features, np.linalg.solve(system[:, :-1] + penalty, system[:, -1])


def isotonic(values: np.ndarray, hits: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve nearest to the shares ``hits / n`` over ascending ``values``."""
    blocks: list[list[float]] = []
    for value, hit, size in zip(values, hits, n):
        blocks.append([value * size, hit, size])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted.

    ``score`` is the probability of ``quality`` 1, from the text alone; empty
    texts have one too. Labels of fold 0 are never looked at. Null labels are
    left out. Without labels to learn from every score is 0.5.
    """
    described = stored(describe(docs), "quality-statistics")
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").cast("double").alias("label"))
    labelled = stored(described.join(known.where(fold("_id") != 0), F.col("doc_id") == F.col("_id")).select("x", "label", fold().alias("fold")), "quality-labelled")
    apply = _learn(labelled)

    def run(x: pd.Series) -> pd.Series:
        return pd.Series(apply(np.stack(x)) if len(x) else [], dtype=float)

    scored = described.select("doc_id", (fold() == 0).alias("held_out"), F.pandas_udf(run, "double")("x").alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def _learn(labelled: DataFrame):
    """A function from statistics to calibrated scores."""
    if labelled.isEmpty():
        return lambda x: np.full(len(x), 0.5)
    features, weights = _fit(labelled.where("fold != 1"))
    raw = lambda x: np.clip(features(x) @ weights, -0.5, 1.5)
    binned = F.pandas_udf(lambda x: pd.Series(np.floor((raw(np.stack(x)) + 0.5) / 2 * BINS).astype(int)), "int")
    rows = labelled.where("fold = 1").select(binned("x").alias("bin"), "label").groupBy("bin").agg(F.sum("label"), F.count(F.lit(1))).orderBy("bin").collect()  # at most BINS + 1
    if not rows:
        return lambda x: np.clip(raw(x), 0, 1)
    bins, hits, n = np.array(rows, dtype=float).T
    at, share = isotonic((bins + 0.5) / BINS * 2 - 0.5, hits, n)
    # Beyond the outermost blocks the curve goes on to 0 and 1, so scores keep their order.
    at, share = np.concatenate(([-0.51], at, [1.51])), np.concatenate(([0.0], share, [1.0]))
    return lambda x: np.interp(raw(x), at, share)
