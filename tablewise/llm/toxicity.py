"""Toxicity scores learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import read_table

WORD = re.compile(r"\w+")
#: Word beginnings of these lengths are features beside the word, to catch inflected forms.
STEMS = (4, 5, 6)
FEATURES = 1 << 20
KEPT_WORDS = 300_000
#: How much more common than in other text a feature of toxic text must be.
LIFT = 3.0


def word_features(word: str) -> list[int]:
    return [zlib.crc32(w.encode()) % FEATURES for w in {f"={word}", *(f"{word[:n]}*" for n in STEMS if len(word) >= n)}]


def text_features(text: str) -> np.ndarray:
    """Hashed words and word beginnings that occur in a text, each once."""
    words = set(WORD.findall(text.lower()))
    return np.unique(np.array([f for w in words for f in word_features(w)], np.int32))


@dataclass
class ToxicityModel:
    """Weights by feature, and a bias; the score of a text is the logistic of their sum."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        known: dict[str, tuple[int, ...]] = {}
        weights, bias = self.weights, self.bias

        def score(text: str) -> float:
            if len(known) > KEPT_WORDS:
                known.clear()
            found: set[int] = set()
            for word in set(WORD.findall(text.lower())):
                own = known.get(word)
                if own is None:
                    own = known[word] = tuple(f for f in word_features(word) if f in weights)
                if own:
                    found.update(own)
            return float(1 / (1 + np.exp(-np.clip(bias + sum(weights[f] for f in sorted(found)), -30, 30))))

        return score


def fit_non_negative(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300, rate: float = 0.05, decay: float = 3e-3
) -> ToxicityModel:
    """Logistic weights that minimise the non-negative positive-unlabelled risk.

    Unlabelled text holds toxic documents too, a share ``prior`` of it.  Their part of
    the loss is taken off again with the confirmed ones; where that would make the clean
    text's risk negative, the step goes the other way, which stops overfitting.  Only
    features that are clearly more common in confirmed toxic documents than in unlabelled
    text get a weight, so that a language or topic does not count: in at least three of
    them and one in 200, and ``LIFT`` times as many as expected.

    A text without any such feature scores at most ``prior``, so that a few examples never
    condemn all texts.  Without a confirmed toxic document, all score 0.001.
    """
    if not toxic or not unlabelled:
        return ToxicityModel({}, float(np.log(0.001 / 0.999)))
    counts, others = np.zeros(FEATURES), np.zeros(FEATURES)
    for total, rows in ((counts, toxic), (others, unlabelled)):
        for row in rows:
            total[row] += 1
    chance = others * (len(toxic) / len(unlabelled))
    ids = np.flatnonzero((counts >= min(len(toxic), max(3, len(toxic) / 200))) & (counts >= LIFT * (chance + 0.5)))

    place = np.full(FEATURES, -1, np.int32)
    place[ids] = np.arange(len(ids))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        columns = [own[own >= 0] for own in (place[row] for row in rows)]
        return np.repeat(np.arange(len(rows)), [len(c) for c in columns]), np.concatenate(columns)

    data = {True: (*matrix(toxic), len(toxic)), False: (*matrix(unlabelled), len(unlabelled))}
    theta, mean, square = np.zeros(len(ids) + 1), 0.0, 0.0
    theta[-1] = np.log(prior / (1 - prior))

    def risk(kind: bool, sign: int) -> tuple[float, np.ndarray]:
        """Mean loss of treating the texts as toxic (sign 1) or clean (-1), and its gradient."""
        at, column, n = data[kind]
        margin = sign * (theta[-1] + np.bincount(at, theta[column], n))
        slope = -sign / (1 + np.exp(np.clip(margin, -30, 30))) / n
        return np.logaddexp(0, -margin).mean(), np.append(np.bincount(column, slope[at], len(ids)), slope.sum())

    for step in range(1, rounds + 1):
        (_, as_toxic), (loss_p, toxic_as_clean), (loss_u, as_clean) = risk(True, 1), risk(True, -1), risk(False, -1)
        clean = as_clean - prior * toxic_as_clean
        gradient = prior * as_toxic + clean if loss_u >= prior * loss_p else -clean
        gradient[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(ids.tolist(), theta[:-1].tolist())), float(min(theta[-1], np.log(prior / (1 - prior)))))


def is_held_out(doc_id: str = "doc_id"):
    """Documents kept for measuring: their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2_000, unlabelled_rows: int = 6_000) -> ToxicityModel:
    """Fit on about ``toxic_rows`` confirmed toxic and ``unlabelled_rows`` other documents, drawn by a hash of their id.

    Only documents that are not held out are drawn.  The share of toxic text is that of
    all labelled documents that are not held out.
    """
    known = labels.where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    labelled, confirmed = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    ids = docs.where(~is_held_out()).select("doc_id")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    part = lambda rows, total: F.lit(min(1.0, rows / max(total, 1)) * 1_000_000)
    picked = known.where("toxic = 1").where(draw < part(toxic_rows, confirmed)).select("doc_id", F.lit(True).alias("confirmed"))
    picked = picked.unionByName(ids.where(draw < part(unlabelled_rows, ids.count())).select("doc_id", F.lit(False).alias("confirmed")))

    def read(batches):
        for batch in batches:
            found = [text_features(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["confirmed", "features"])

    # The picked ids are bounded by the two row counts above.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("confirmed", "text")
    sample = texts.mapInArrow(read, "confirmed boolean, features array<int>").toArrow()
    drawn: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in sample.to_batches():
        for kind, features in zip(batch.column(0).to_pylist(), batch.column(1)):
            drawn[kind].append(features.values.to_numpy())
    return fit_non_negative(drawn[True], drawn[False], (confirmed + 1) / (labelled + 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with the columns ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read; only the text decides.  A NULL text scores as an empty one.
    Columns of these names that ``docs`` already has are replaced; all others stay.
    """
    kept = docs.drop("score", "predicted")

    def score(batches):
        rate = model.scorer()
        for batch in batches:
            scores = pa.array([rate(t or "") for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.record_batch([*batch.columns, scores], names=[*batch.schema.names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "score double"])
    return kept.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
