"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a few statistics of its characters, words and lines. For
labelled texts, Spark sums these statistics and their products by class; the
driver gets only these sums. Each class covariance is shrunk towards a
multiple of the identity, so that it can be inverted whatever the sample, and
the score compares the two Gaussian log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import packed

STATISTICS = [
    "log_words",
    "word_length",
    "upper_share",
    "symbol_share",
    "digit_share",
    "mark_share",
    "distinct_words",
    "distinct_pairs",
    "commonest_word",
    "stop_share",
]

#: How far class covariances are shrunk towards the identity.
SHRINKAGE = 0.1
#: Texts with fewer words than this are judged partly by the share of good texts alone.
TELLING_WORDS = 20
#: Log-densities are divided by this before they become a score, as the statistics are no true Gaussians.
TEMPERATURE = 4.0


def _kinds() -> np.ndarray:
    """Upper case, symbols, digits and ordinary punctuation marks among the byte values."""
    kinds = np.zeros((4, 256), dtype=bool)
    kinds[0, ord("A") : ord("Z") + 1] = True
    kinds[1, 33:127] = True
    for begin, end in ("AZ", "az", "09"):
        kinds[1, ord(begin) : ord(end) + 1] = False
    marks = [ord(c) for c in ".,;:?'\"-()"]
    kinds[1, marks] = False
    kinds[2, ord("0") : ord("9") + 1] = True
    kinds[3, marks] = True
    return kinds


_KINDS = _kinds()


def _statistics(found: packed.Words) -> np.ndarray:
    """One row of statistics for each text; a text without words gets zeros."""
    out = np.zeros((len(found), len(STATISTICS)))
    marks = np.zeros((4, len(found.data) + 1), dtype=np.int64)
    np.cumsum(_KINDS[:, found.data], axis=1, out=marks[:, 1:])
    begins, ends = found.text_at[:-1], found.text_at[1:]
    counts = (marks[:, ends] - marks[:, begins]).T
    inside = np.append(0, np.cumsum(packed.is_word(found.data)))
    size = inside[ends] - inside[begins]
    words = np.diff(found.at)
    some = words > 0
    out[:, 0] = np.log1p(words)
    out[some, 1] = np.log(size[some] / words[some])
    # square roots spread the many small shares
    out[some, 2:6] = np.sqrt(counts[some] / size[some, None])
    pairs = packed.windows(found.hashes, (0, 1))
    for k in np.flatnonzero(some).tolist():
        own = np.sort(found.hashes[found.at[k] : found.at[k + 1]])
        edges = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        repeats = np.diff(np.append(edges, len(own)))
        out[k, 6] = len(edges) / len(own) ** 0.9
        two = pairs[found.at[k] : found.at[k + 1] - 1]
        out[k, 7] = len(np.unique(two)) / len(two) if len(two) else 1.0
        out[k, 8] = np.sqrt(repeats.max() / len(own)) if len(own) > 20 else 0.25
        out[k, 9] = np.sqrt(repeats[repeats > 2].sum() / len(own))
    return out


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``x`` (the values of ``STATISTICS``) for every row; NULL counts as an empty text."""

    def measure(batches):
        for batch in batches:
            for found in packed.words(batch.column(1)):
                x = _statistics(found)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
                ids = batch.column(0).slice(found.first_row, len(found))
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))], ["id", "x"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(measure, "id long, x array<double>")


@dataclass
class Gaussian:
    """One class: its mean and the Cholesky factor of its inverse covariance."""

    weight: float
    mean: np.ndarray
    factor: np.ndarray
    log_determinant: float

    @staticmethod
    def fit(count: float, total: np.ndarray, products: np.ndarray, share: float) -> Gaussian:
        mean = total / count
        covariance = products / count - np.outer(mean, mean)
        covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * max(np.trace(covariance) / len(mean), 1e-6) * np.eye(len(mean))
        lower = np.linalg.cholesky(covariance)
        return Gaussian(share, mean, np.linalg.inv(lower), 2 * np.log(np.diag(lower)).sum())

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = (((x - self.mean) @ self.factor.T) ** 2).sum(axis=1)
        return np.log(self.weight) - 0.5 * (distance + self.log_determinant)


@dataclass
class Discriminant:
    """The fitted classifier; without rows of both classes it answers with the share of class 1."""

    centre: np.ndarray
    spread: np.ndarray
    classes: tuple[Gaussian, Gaussian] | None
    share: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(x), self.share)
        told = np.minimum(1, np.expm1(x[:, 0]) / TELLING_WORDS)
        x = (x - self.centre) / self.spread
        difference = (self.classes[1].log_density(x) - self.classes[0].log_density(x)) / TEMPERATURE
        difference = told**2 * difference + (1 - told**2) * np.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit(labelled: DataFrame, label_col: str = "label") -> Discriminant:
    """Learn from rows with ``x`` and a label of 0 or 1; other labels are ignored."""
    width = len(STATISTICS)
    cells = [F.sum(F.col("x")[i]) for i in range(width)]
    cells += [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(width) for j in range(i, width)]
    rows = labelled.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int")).agg(F.count("*"), *cells).collect()
    sums = {}
    for label, count, *values in rows:
        products = np.zeros((width, width))
        products[np.triu_indices(width)] = values[width:]
        sums[label] = (count, np.array(values[:width]), products + np.triu(products, 1).T)
    if len(sums) < 2:
        return Discriminant(np.zeros(width), np.ones(width), None, float(next(iter(sums), 0.5)))
    count = sum(s[0] for s in sums.values())
    centre = sum(s[1] for s in sums.values()) / count
    spread = np.sqrt(np.maximum(np.diag(sum(s[2] for s in sums.values())) / count - centre**2, 1e-9))
    classes = []
    for label in (0, 1):
        n, total, products = sums[label]
        shifted = products - np.outer(total, centre) - np.outer(centre, total) + n * np.outer(centre, centre)
        classes.append(Gaussian.fit(n, (total - n * centre) / spread, shifted / np.outer(spread, spread), 0.5))
    return Discriminant(centre, spread, tuple(classes), sums[1][0] / count)


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """Columns ``id`` and ``score`` (0 to 1; higher means better quality) for all rows with ``x``."""

    def apply(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["id", "score"])

    return measured.select("id", "x").mapInArrow(apply, "id long, score double")
