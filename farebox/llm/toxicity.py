"""Scoring toxicity with a factorization machine over hashed terms.

A document is the set of its words and of their first letters, hashed into a
fixed number of features.  Besides a weight per feature the machine learns a
short vector per feature whose products weigh pairs of features, so an insult
next to a mention of a group can count for more than the two apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

STEM = 4  # letters of a word that stand for its inflected forms


class Model(NamedTuple):
    bias: float
    weights: np.ndarray  # features x (1 + factors): the linear weight, then the pair vector


def hashed_terms(text: Column, features: int) -> Column:
    """Feature numbers, from 1, of the distinct lower-case words and of the longer ones' first letters."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                                  F.lit(r"\p{L}+"), F.lit(0)))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM),
                        lambda w: F.concat(F.substring(w, 1, STEM), F.lit("~")))
    return F.array_distinct(F.transform(F.concat(words, stems), lambda t: F.pmod(
        F.xxhash64(t), F.lit(features - 1)).cast("int") + 1))


def _raw_scores(model: Model, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score before the logistic function, and the summed vectors, per document."""
    rows = model.weights[terms]
    sums = np.add.reduceat(rows, starts, axis=0)
    squares = np.add.reduceat(rows[:, 1:] ** 2, starts, axis=0)
    return model.bias + sums[:, 0] + ((sums[:, 1:] ** 2 - squares) / 2).sum(axis=1), sums


def _flat(documents) -> tuple[np.ndarray, np.ndarray]:
    """All feature numbers in a row, and where each document starts; feature 0, which weighs nothing, stands in for none."""
    filled = [d if len(d) else [0] for d in documents]
    return np.concatenate(filled).astype(np.int64), np.cumsum([0] + [len(d) for d in filled[:-1]])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_terms(documents: list, labels: np.ndarray, features: int, evidence: float) -> np.ndarray:
    """Features whose shares in toxic and other documents differ by over ``evidence`` standard errors."""
    toxic, other = (np.bincount(np.concatenate([np.zeros(0, np.int64), *some]), minlength=features) for some in (
        [d for d, t in zip(documents, labels) if t == wanted] for wanted in (1, 0)))
    n_toxic, n_other = max(1, (labels == 1).sum()), max(1, (labels == 0).sum())
    share = (toxic + other + 1) / (n_toxic + n_other)  # one more, so rare terms need more
    error = np.sqrt(share * np.maximum(1 - share, 1e-9) * (1 / n_toxic + 1 / n_other))
    return np.abs(toxic / n_toxic - other / n_other) > evidence * error


def telling_together(documents: list, labels: np.ndarray, known: np.ndarray, evidence: float, frequent: int = 1024,
                     rows: int = 20) -> np.ndarray:
    """``known`` and the features that tell the classes apart only beside another one.

    Among the documents with one feature, the share that has the other must differ
    between the classes by over ``evidence`` standard errors.  Only the ``frequent``
    most common features are tried, and ones that ``rows`` documents of each class have.
    """
    count = np.bincount(np.concatenate([np.zeros(0, np.int64), *documents]), minlength=len(known))
    tried = np.argsort(-count, kind="stable")[:frequent]
    column = np.full(len(known), -1)
    column[tried] = np.arange(len(tried))
    both = np.zeros((2, len(tried), len(tried)))  # documents of each class that have two features
    for top in range(0, len(documents), 1000):
        some = [column[d] for d in documents[top:top + 1000]]
        has = np.zeros((len(some), len(tried)), np.float32)
        for row, columns in zip(has, some):
            row[columns[columns >= 0]] = 1
        for label in (0, 1):
            part = has[labels[top:top + 1000] == label]
            both[label] += part.T @ part
    n = np.maximum(1, both.diagonal(axis1=1, axis2=2))[:, :, None]
    share = (both.sum(0) + 1) / (n.sum(0) + 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n).sum(0))
    tells = (np.abs(both[1] / n[1] - both[0] / n[0]) > evidence * error) & (n.min(0) >= rows) & ~known[tried]
    found = known.copy()
    found[tried[tells.any(0) | tells.any(1)]] = True
    return found


def train(documents: list, labels: np.ndarray, features: int, factors: int = 4, epochs: int = 6,
          steps: int = 1000, batch: int = 128, step: float = 0.05, decay: float = 1e-5, evidence: float = 5.0,
          positive: float = 3.0, seed: int = 1) -> Model:
    """Stochastic gradient descent with a step size per weight, in ``epochs`` passes or ``steps`` steps if that is more.

    Only terms that tell the classes apart, alone or beside another, get weights, or
    the many others would outvote a single insult in a long document.  Toxic documents, the rarer ones,
    count ``positive`` times.
    """
    rng = np.random.default_rng(seed)
    known = telling_terms(documents, labels, features, evidence)
    known = telling_together(documents, labels, known, evidence + 1)  # stricter, as there are many pairs
    documents = [d[known[d]] for d in documents]
    weights = np.zeros((features, 1 + factors), np.float32)
    weights[known, 1:] = rng.normal(0, 0.01, (known.sum(), factors))
    # Start from the odds of the classes; without any labels a text is taken for clean.
    bias = math.log((positive * (labels == 1).sum() + 1) / ((labels == 0).sum() + 2))
    seen = np.full_like(weights, 1e-3)
    for _ in range(max(epochs, math.ceil(steps * batch / len(documents))) if documents else 0):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            terms, starts = _flat([documents[i] for i in some])
            raw, sums = _raw_scores(Model(bias, weights), terms, starts)
            error = (_sigmoid(raw) - labels[some]) * np.where(labels[some] > 0, positive, 1)
            owner = np.repeat(np.arange(len(some)), np.diff(np.append(starts, len(terms))))
            touched, at_row = np.unique(terms, return_inverse=True)
            pull = error[owner][:, None] * np.hstack([np.ones((len(terms), 1), np.float32),
                                                      sums[owner, 1:] - weights[terms, 1:]])
            slope = np.stack([np.bincount(at_row, pull[:, k], len(touched)) for k in range(1 + factors)], 1)
            slope = slope / len(some) + decay * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] -= step * slope / np.sqrt(seen[touched])
            weights[0] = 0
            bias -= step * float(error.mean())
    return Model(bias, weights)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", features: int = 1 << 18,
                 max_rows: int = 20_000, **options) -> Model:
    """A model from rows with a text and a 0/1 label, trained in one task.

    Of more than ``max_rows`` rows about that many are used, chosen by the hash
    of their text.  Rows without a 0/1 label teach nothing; without any row the
    model takes every text for clean.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
              .select("label", hashed_terms(F.col("text"), features).alias("terms")))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"label": [], "terms": []}), *batches])
        order = sorted(range(len(rows)), key=lambda i: (len(rows["terms"].iloc[i]), rows["terms"].iloc[i].tobytes()))
        rows = rows.iloc[order]  # so the model doesn't depend on how the rows arrived
        model = train(list(rows["terms"]), rows["label"].to_numpy(np.float32), features, **options)
        yield pd.DataFrame({"bias": [model.bias], "weights": [model.weights.tobytes()]})

    rows = sample.repartition(1).mapInPandas(fit, "bias double, weights binary").collect()
    if not rows:
        return train([], np.zeros(0), features, **options)
    return Model(rows[0]["bias"], np.frombuffer(rows[0]["weights"], np.float32).reshape(features, -1))


def toxicity(model: Model, text: Column) -> Column:
    """The chance, 0 to 1, that a text would be labelled toxic; NULL counts as empty."""
    @pandas_udf("double")
    def score(terms: pd.Series) -> pd.Series:
        if not len(terms):
            return pd.Series([], dtype="float64")
        flat, starts = _flat(terms)
        return pd.Series(_sigmoid(_raw_scores(model, flat, starts)[0].astype(np.float64)))
    return score(hashed_terms(text, len(model.weights)))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(documents.join(labels, "doc_id").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
