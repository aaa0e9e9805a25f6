"""Quality classifier by co-training.

Two classifiers look at different sides of a document: one at what its text is made
of, one at what is known about it (source, language, length).  Both start from the
labelled documents.  In each round either labels the documents without a label that
it is sure of, for the other to learn from.  In the end a calibration on labelled
documents that neither has seen weighs the two views into one probability.

The features of all documents are computed where the texts are and written once;
training reads only them.  The finished model is a few hundred numbers, so scoring
is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from lakestrata.llm.common import append_columns, stored, text_bytes, unused

ROUNDS = 2
#: How sure a classifier must be of a document to label it for the other.
SURE = 0.98
THRESHOLD = 0.5
#: Slots that sources and languages are hashed into.
SLOTS = 64

_KIND = np.full(256, 4)  # other signs
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = 1
_KIND[65:91] = 2
_KIND[97:123] = 3
_KIND[128:] = 3  # letters outside ASCII


def text_features(text: bytes | None) -> list[float]:
    """What the text is made of: kinds of characters, length and variety of words, repeated lines."""
    if not text or not (own := text.split()):
        return [1.0] + [0.0] * 9
    kinds = np.bincount(_KIND, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 5) / len(text)
    lines = text.split(b"\n")
    different = len(set(own)) / len(own)
    return [
        0.0,
        *(10 * kinds[[1, 2, 4]]),
        min(20.0, len(text) / len(own)) / 5,
        different,
        different * np.log1p(len(own)) / 5,
        len(set(lines)) / len(lines),
        np.log1p(len(own)) / 5,
        min(1.0, 10 * kinds[4]) ** 2,
    ]


def page_features(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """What is known about the document besides its text."""
    out = [0.0] * (SLOTS + 2)
    for kind, value in (("source", source), ("lang", lang)):
        out[xxhash.xxh32_intdigest(f"{kind}={value}") % SLOTS] += 1.0
    out[SLOTS:] = [np.log1p(max(0, n_chars or 0)) / 5, float(n_chars is None)]
    return out


@dataclass
class View:
    """A logistic regression over one side of the documents."""

    weights: np.ndarray
    bias: float

    def logit(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features @ self.weights + self.bias, -30, 30)


@dataclass
class QualityModel:
    """Both views and how they combine; ``None`` views mean that there was nothing to learn from."""

    text: View | None = None
    page: View | None = None
    mix: View | None = None

    def probability(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        if self.mix is None:
            return np.ones(len(text))
        return 1 / (1 + np.exp(-self.mix.logit(np.stack([self.text.logit(text), self.page.logit(page)], 1))))


def _features(batch: pa.RecordBatch, text: str, source: str, lang: str, n_chars: str) -> tuple[np.ndarray, np.ndarray]:
    known = zip(*(batch.column(c).to_pylist() for c in (source, lang, n_chars)))
    return np.array([text_features(t) for t in text_bytes(batch, text)]), np.array([page_features(*k) for k in known])


def _fit(rows: DataFrame, features: str, penalty: float = 1e-4) -> View:
    model = LogisticRegression(featuresCol="_v", labelCol="label", maxIter=15, tol=1e-4, regParam=penalty).fit(
        rows.select(array_to_vector(features).alias("_v"), F.col("label").cast("double"))
    )
    return View(model.coefficients.toArray(), float(model.intercept))


def _logit(view: View, features: str) -> F.Column:
    weights = F.array(*[F.lit(float(w)) for w in view.weights])
    return F.aggregate(F.zip_with(features, weights, lambda a, b: a * b), F.lit(view.bias), lambda s, x: s + x)


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
    n_chars: str = "n_chars",
    label: str = "quality",
    rounds: int = ROUNDS,
    sure: float = SURE,
) -> QualityModel:
    """Learn from labelled (1 good, 0 bad) and unlabelled documents.

    A fifth of the labelled documents, chosen by id, is kept for the calibration.  If a document has
    several labels, the lowest counts.  Without examples of both kinds every document is taken as good.
    """

    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(list(f), pa.list_(pa.float64())) for f in _features(batch, text, source, lang, n_chars)]

    kinds = [StructField("text_view", ArrayType(DoubleType())), StructField("page_view", ArrayType(DoubleType()))]
    read = append_columns(docs.select(doc_id, text, source, lang, n_chars), features, kinds, (text, source, lang, n_chars))
    known = labels.groupBy(F.col(doc_id).alias("_labelled")).agg(F.min(label).cast("int").alias("label"))
    rows = stored(read.join(known, F.col(doc_id) == F.col("_labelled"), "left").drop("_labelled"), "quality-features")

    held = F.pmod(F.xxhash64(doc_id), F.lit(5)) == 0
    seen = rows.where(F.col("label").isNotNull() & ~held)
    unseen = rows.where(F.col("label").isNotNull() & held)
    enough = all(part.select("label").distinct().count() == 2 for part in (seen, unseen))
    if not enough:
        return QualityModel()
    unlabelled = rows.where(F.col("label").isNull())
    text_rows = page_rows = seen
    model = QualityModel(_fit(seen, "text_view"), _fit(seen, "page_view"))
    edge = float(np.log(sure / (1 - sure)))
    for _ in range(rounds):
        judged = unlabelled.withColumn("_t", _logit(model.text, "text_view")).withColumn("_p", _logit(model.page, "page_view"))
        # a document on which the other view is as sure of the opposite teaches nobody
        by_text = judged.where((F.abs("_t") > edge) & ~((F.abs("_p") > edge) & (F.signum("_t") != F.signum("_p"))))
        by_page = judged.where((F.abs("_p") > edge) & ~((F.abs("_t") > edge) & (F.signum("_t") != F.signum("_p"))))
        page_rows = seen.unionByName(by_text.withColumn("label", (F.col("_t") > 0).cast("int")).select(seen.columns))
        text_rows = seen.unionByName(by_page.withColumn("label", (F.col("_p") > 0).cast("int")).select(seen.columns))
        model = QualityModel(_fit(text_rows, "text_view"), _fit(page_rows, "page_view"))
    both = unseen.select("label", F.array(_logit(model.text, "text_view"), _logit(model.page, "page_view")).alias("both"))
    model.mix = _fit(both, "both", 1e-3)
    return model


def score(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
    n_chars: str = "n_chars",
    out: str = "quality",
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add the probability that each document is good.

    A null or empty text is judged like any other, by the features of an empty text; unknown sources
    and languages count as one value each.
    """

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(model.probability(*_features(batch, text, source, lang, n_chars)))]

    return append_columns(docs, judge, [StructField(out, DoubleType())], drop)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **columns) -> DataFrame:
    """The documents, with the columns they had, that are good with at least the given probability."""
    out = unused(docs, "quality")
    return score(docs, train(docs, labels, **columns), out=out).where(F.col(out) >= threshold).drop(out)
