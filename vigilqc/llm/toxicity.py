"""Severity of toxic language by cumulative-link ordinal regression.

Grades 0 < 1 < ... < G-1 share one weight vector over the features present in a text
(whole words, and their first four and five letters, which catch inflected forms):
``P(grade <= k) = sigmoid(threshold_k - score)`` with ordered thresholds, so a score moves
a document through all grades at once. The output is the expected grade,
``sum_k P(grade > k)``.

The model is fitted on a bounded sample of labelled documents (``max_documents``, chosen
by a hash of the id). Features enter it by a score test against the grade, which keeps the
model at ``max_features`` weights however large the vocabulary is. Every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table, release, written

WORD = re.compile(r"\w+")
STEMS = (4, 5)
REMEMBERED = 100_000
JAVA_NON_WORD = r"[^\p{L}\p{N}\p{M}_]+"


class SeverityModel:
    """Feature weights shared by all thresholds; ``thresholds`` rise with the grade."""

    def __init__(self, weights: dict[str, float], thresholds: tuple[float, ...]) -> None:
        self.weights, self.thresholds = weights, thresholds
        self.plain: set[str] = set()
        self.telling: dict[str, set[str]] = {}

    def expected(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        if len(self.plain) > REMEMBERED:
            self.plain.clear()
        for word in words - self.plain - self.telling.keys():
            if found := {word, *(word[:n] + "*" for n in STEMS if len(word) > n)} & self.weights.keys():
                self.telling[word] = found
            else:
                self.plain.add(word)
        features = set().union(*(self.telling[w] for w in words & self.telling.keys()))
        score = sum(self.weights[f] for f in sorted(features))
        return float(np.sum(_sigmoid(score - np.array(self.thresholds))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _likelihoods(x: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
    """P(grade) per row and grade, and the density of the link at each grade's two borders."""
    below = _sigmoid(thresholds[None, :] - (x @ weights)[:, None])
    edge = np.zeros((len(x), 1))
    cumulative = np.hstack([edge, below, edge + 1])
    slope = np.hstack([edge, below * (1 - below), edge])
    return np.maximum(np.diff(cumulative, axis=1), 1e-12), slope


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, n_grades: int,
                        ridge: float = 0.1, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the ridge-penalised likelihood.

    Fisher scoring with step halving; a step that would disorder the thresholds is halved.
    """
    n, width = x.shape
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n, 1e-3, 1 - 1e-3)
    thresholds = np.log(shares / (1 - shares)) + 1e-6 * np.arange(n_grades - 1)
    weights = np.zeros(width)

    def objective(w, t):
        if np.any(np.diff(t) <= 0):
            return -np.inf
        return np.log(_likelihoods(x, w, t)[0][np.arange(n), grades]).sum() - ridge / 2 * w @ w

    value = objective(weights, thresholds)
    for _ in range(rounds):
        p, slope = _likelihoods(x, weights, thresholds)
        gradient = np.zeros(width + n_grades - 1)
        information = np.zeros((len(gradient), len(gradient)))
        for k in range(n_grades):
            score = np.zeros((n, len(gradient)))
            score[:, :width] = x * ((slope[:, k] - slope[:, k + 1]) / p[:, k])[:, None]
            if k < n_grades - 1:
                score[:, width + k] += slope[:, k + 1] / p[:, k]
            if k > 0:
                score[:, width + k - 1] -= slope[:, k] / p[:, k]
            gradient += score[grades == k].sum(axis=0)
            information += score.T @ (score * p[:, k][:, None])
        gradient[:width] -= ridge * weights
        information[np.arange(width), np.arange(width)] += ridge
        information += 1e-6 * np.eye(len(gradient))
        step = np.linalg.solve(information, gradient)
        for _ in range(30):
            moved = objective(weights + step[:width], thresholds + step[width:])
            if moved > value:
                break
            step /= 2
        else:
            break
        weights, thresholds = weights + step[:width], thresholds + step[width:]
        gained, value = moved - value, moved
        if gained < 1e-6 * n:
            break
    return weights, thresholds


def _stems(letters: int) -> Column:
    """The first letters of all longer words, marked with a star."""
    longer = F.filter("words", lambda w: F.length(w) > letters)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, letters), F.lit("*")))


def fit_severity(documents: DataFrame, grades: DataFrame, max_documents: int = 10_000,
                 max_features: int = 256, least_documents: int = 5, least_z: float = 4.5) -> SeverityModel:
    """Fit on at most ``max_documents`` rows of ``grades`` (doc_id, grade 0..G-1).

    Null ids or grades take no part. Without any graded document, or with a single grade,
    every document gets expected severity 0 (or that grade's constant).
    """
    chosen = (grades.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), JAVA_NON_WORD))
    sample = written(documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "grade", words.alias("words"))
              .select("doc_id", "grade", F.array_distinct(F.concat("words", *map(_stems, STEMS))).alias("words")), "graded-words")
    totals = sample.agg(F.count("*"), F.sum("grade"), F.sum(F.col("grade") * F.col("grade")), F.max("grade")).first()
    n, summed, squares, top = (int(v or 0) for v in totals)
    variance = squares / n - (summed / n) ** 2 if n else 0
    if variance <= 0:
        return SeverityModel({}, tuple([-40.0] * top))
    mean = summed / n
    excess = F.sum(F.col("grade") - F.lit(mean))
    spread = F.sqrt(F.count("*") * (1 - F.count("*") / F.lit(n + 1)) * F.lit(variance))
    picked = [r[0] for r in (
        sample.select("grade", F.explode("words").alias("word")).where("word != ''").groupBy("word")
        .agg(F.count("*").alias("n"), (excess / spread).alias("z"))
        .where((F.col("n") >= least_documents) & (F.abs("z") >= least_z))
        .orderBy(F.desc(F.abs("z")), "word").limit(max_features).collect())]
    rows = sample.select("grade", F.array_intersect("words", F.array(*map(F.lit, picked)) if picked
                                                    else F.array().cast("array<string>"))).collect()
    column = {w: j for j, w in enumerate(picked)}
    x = np.zeros((len(rows), len(picked)))
    for i, (_, found) in enumerate(rows):
        x[i, [column[w] for w in found]] = 1
    weights, thresholds = fit_cumulative_link(x, np.array([r[0] for r in rows]), top + 1)
    return SeverityModel(dict(zip(picked, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def expected_severity(model: SeverityModel, text: Column) -> Column:
    """Expected grade of a text column; null and empty texts get that of a text without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release()
        for texts in batches:
            yield texts.map(model.expected).astype("float64")

    return score(text)


def graded_labels(labels: DataFrame) -> DataFrame:
    """The ``labels`` table's toxic mark as severity grade: its two grades give one threshold."""
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is nearer to toxic than to clean."""
    documents = corpus_table(spark, tables_dir, "documents")
    model = fit_severity(documents, graded_labels(corpus_table(spark, tables_dir, "labels")))
    severity = expected_severity(model, F.col("text"))
    return (documents.select("doc_id", severity.alias("severity"))
            .withColumn("toxic", F.col("severity") >= 0.5))


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str,
                  most: float = 0.5) -> DataFrame:
    """The documents whose expected severity stays under ``most``, with all their columns."""
    model = fit_severity(documents, graded_labels(corpus_table(spark, tables_dir, "labels")))
    return documents.where(expected_severity(model, documents["text"]) < most)
