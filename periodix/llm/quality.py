"""Document quality by hierarchical empirical Bayes.

A classifier judges each document by its text. Where a document comes from
says something too: its host, and the section of the host it lies in. A
section's share of good documents is drawn towards its host's, and a host's
towards that of all documents, the more so the fewer documents there are. How
strongly is estimated from how much the shares differ beyond chance. The result
combines what the text says with what its origin says, without the document
itself counting twice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodix.llm.annotate import Annotator, annotate
from periodix.llm.stored import stored

#: Weakest and strongest pull towards the level above, in documents.
PULL = (1.0, 10_000.0)


def _features(text: str | None) -> list[float]:
    """Shares of shouted, repeated and distinct words, marks and symbols per word, word length and number of words.

    All are 0 without words.
    """
    words = text.split() if text else []
    if not words:
        return [0.0] * 7
    n, letters = len(words), sum(map(len, words))
    again = sum(a == b for a, b in zip(words, words[1:]))
    shouted = sum(w.isupper() and len(w) > 1 for w in words)
    marks = text.count("!") + text.count("?")
    symbols = sum(text.count(c) for c in "|<>{}#*=_~^\\")
    return [shouted / n, again / n, len(set(words)) / n, min(2.0, marks / n), min(2.0, symbols / n), min(30.0, letters / n) / 10, np.log1p(n) / 5]


def with_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    def start() -> Annotator:
        return lambda texts: [[_features(t) for t in texts]]

    return annotate(docs, text_column, "features array<double>", start)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the features and their squares, and the share of good documents it was fitted to."""

    weights: list[float]
    share: float

    def evidence(self) -> Column:
        """Log odds that the text adds to those of its origin."""
        terms = " + ".join(f"{w!r}D * {x}" for w, x in zip(self.weights[1:], [f"features[{i}]" for i in range(7)] + [f"features[{i}] * features[{i}]" for i in range(7)]))
        return F.expr(f"{self.weights[0] - float(_logit(self.share))!r}D + {terms}")


def _logit(p: float) -> float:
    return np.log(p / (1 - p))


def train(rows: list[tuple[list[float], int]]) -> QualityModel:
    """Fit to (features, 1 for good or 0) pairs by Newton's method with a slight pull to 0."""
    if not rows:
        return QualityModel([0.0] * 15, 0.5)
    x = np.array([f for f, _ in rows])
    x = np.hstack([np.ones((len(x), 1)), x, x**2])
    y = np.array([good for _, good in rows], dtype=float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        pull = np.full(x.shape[1], 0.1)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel([float(w) for w in weights], float(np.clip(y.mean(), 0.01, 0.99)))


def _pull(groups: DataFrame, mean: float) -> float:
    """How many documents of the level above a group's own documents are weighed against, by the method of moments."""
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2).alias("spread"), F.sum(F.col("n") * F.col("n")).alias("nn")
    ).first()
    chance = mean * (1 - mean)
    size = (row.n - row.nn / row.n) if row.n else 0
    between = (row.spread - (row.k - 1) * chance) / size if size > 0 else 0.0
    return float(np.clip(chance / between - 1, *PULL)) if between > 0 else PULL[1]


def score_quality(docs: DataFrame, model: QualityModel, host: Column, section: Column) -> DataFrame:
    """Add ``score``, the probability that a document is good, and ``prior``, what its origin alone says.

    ``docs`` must have the column ``features``. Null hosts and sections count as
    values of their own. Counts are summed before they are moved, so a host of
    any size is no burden, and only three numbers reach the driver.
    """
    names = [c for c in docs.columns if c not in ("score", "prior", "features")]
    rows = docs.select(*names, model.evidence().alias("_evidence"), F.coalesce(host.cast("string"), F.lit("\0")).alias("_host"), F.coalesce(section.cast("string"), F.lit("\0")).alias("_section"))
    base = float(_logit(model.share))
    rows = stored(rows.withColumn("_own", 1 / (1 + F.exp(-(F.col("_evidence") + base)))), "quality-evidence")
    sections = stored(rows.groupBy("_host", "_section").agg(F.count("*").alias("n"), F.sum("_own").alias("good")), "section-quality")
    hosts = sections.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n"), F.sum("good")).first()
    mean = min(0.999, max(0.001, total[1] / total[0])) if total[0] else 0.5
    to_all, to_host = _pull(hosts, mean), _pull(sections, mean)

    hosts = hosts.select("_host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    out = rows.join(sections.join(hosts, "_host"), ["_host", "_section"])
    of_host = (F.col("host_good") - F.col("_own") + to_all * mean) / (F.col("host_n") - 1 + to_all)
    prior = (F.col("good") - F.col("_own") + to_host * of_host) / (F.col("n") - 1 + to_host)
    prior = F.least(F.lit(0.9999), F.greatest(F.lit(0.0001), prior))
    odds = F.col("_evidence") + F.log(F.col("prior") / (1 - F.col("prior")))
    return out.withColumn("prior", prior).select(*names, (1 / (1 + F.exp(-odds))).alias("score"), "prior")
