"""Toxicity by multiple-instance learning.

Only whole documents carry labels. Each sentence gets a probability p from a
linear model over its words and word beginnings, and a document is toxic when
any of its sentences is: P = 1 - prod(1 - p) (noisy-or). Training follows the
gradient of the document loss through that formula, so the model learns which
sentences offend, and can name them.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import crc_remainder, over_columns, read_table, sample_by_hash

#: Labelled documents read for training.
TRAINING_DOCUMENTS = 5000
THRESHOLD = 0.3
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6, 7)
#: A feature must stand in one of this many documents, else the model learns single texts by their rare words.
_RAREST_SHARE = 100
_BIAS = -7.0


def word_features(word: str) -> list[str]:
    """The word and its beginnings. A whole word is not a beginning: it may be harmless where longer ones offend."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)]


class SentenceModel:
    """Log-odds per word feature; a word's weight is the sum over its features."""

    def __init__(self, weights: dict[str, float], bias: float = _BIAS):
        self.weights, self.bias, self._known = weights, bias, {}

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "_known": {}}

    def word_weight(self, word: str) -> float:
        value = self._known.get(word)
        if value is None:
            if len(self._known) > 500_000:
                self._known.clear()
            value = self._known[word] = sum(self.weights.get(x, 0.0) for x in word_features(word))
        return value

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The document's probability and its offending sentences, in order."""
        clean, found = 0.0, []
        for match in _SENTENCE.finditer(text or ""):
            weight = sum(map(self.word_weight, set(_WORD.findall(match[0].lower()))))
            if weight > 0:
                odds = np.exp(min(weight + self.bias, 30.0))
                clean -= np.log1p(odds)
                if odds / (1 + odds) >= THRESHOLD:
                    found.append(match[0].strip())
        return float(abs(np.expm1(clean))), found


def train(texts: list[str], labels: list[int], steps: int = 150, min_documents: int = 4) -> SentenceModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or loss.

    Features of fewer than ``min_documents`` documents, or of fewer than one in
    a hundred, are left out.
    """
    known: dict[str, int] = {}
    by_word: dict[str, list[int]] = {}
    # Features of all sentences one after another, how many each sentence has, and the features of all documents.
    listed, sizes, owned, of_documents = array("i"), array("i"), array("i"), array("i")
    for number, text in enumerate(texts):
        document: set[int] = set()
        for match in _SENTENCE.finditer(text or ""):
            # A beginning counts once per word, as it does in a score.
            features: list[int] = []
            for word in set(_WORD.findall(match[0].lower())):
                if word not in by_word:
                    by_word[word] = [known.setdefault(x, len(known)) for x in word_features(word)]
                features.extend(by_word[word])
            listed.extend(features)
            sizes.append(len(features))
            owned.append(number)
            document.update(features)
        of_documents.extend(document)
    if not known or not any(labels):
        return SentenceModel({})
    common = np.bincount(of_documents, minlength=len(known)) >= max(min_documents, len(texts) // _RAREST_SHARE)
    place = np.cumsum(common) - 1
    index = {x: int(place[i]) for x, i in known.items() if common[i]}
    if not index:
        return SentenceModel({})
    # Only common features stay in memory for the steps.
    del known, by_word, of_documents
    column, owner = np.frombuffer(listed, np.int32), np.array(owned)
    kept = common[column]
    sentence, column = np.repeat(np.arange(len(owner), dtype=np.int32), sizes)[kept], place[column[kept]]
    del listed, kept
    target, weights = np.array(labels, float), np.zeros(len(index))
    scale = np.full(len(index), 1e-6)
    for _ in range(steps):
        logit = np.clip(_BIAS + np.bincount(sentence, weights[column], len(owner)), -30, 30)
        p = 1 / (1 + np.exp(-logit))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(target))
        whole = np.clip(-np.expm1(clean), 1e-9, 1)
        # d loss / d logit of a sentence: p for clean documents, -p (1 - P) / P for toxic ones.
        slope = np.where(target > 0, -(1 - whole) / whole, 1.0)[owner] * p
        gradient = np.bincount(column, slope[sentence], len(index)) + 0.01 * weights
        scale += gradient**2
        weights -= 0.5 * gradient / np.sqrt(scale)
    return SentenceModel({x: float(weights[i]) for x, i in index.items() if abs(weights[i]) > 0.05})


def learn_toxicity(labelled: DataFrame, rows: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Train on up to ``rows`` labelled documents (columns doc_id, text, toxic), chosen by id."""
    sample = sample_by_hash(labelled.where("toxic is not null and text is not null").select("doc_id", "text", "toxic"),
                            "doc_id", rows).collect()
    return train([row["text"] for row in sample], [int(row["toxic"] == 1) for row in sample])


def score_toxicity(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, score, sentences) per row; null and empty texts score 0 and name no sentence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        found = [shared.value.score(text) for text in frame["text"]]
        return pd.DataFrame({"doc_id": frame["doc_id"], "score": [x[0] for x in found], "sentences": [x[1] for x in found]})

    return documents.select("doc_id", "text").mapInPandas(
        lambda frames: over_columns(frames, score), "doc_id long, score double, sentences array<string>")


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their toxic label, one label per id (the highest, if they differ), held-out ids left out."""
    usable = labels.where(crc_remainder("doc_id", 4) != 2).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Choose the sample by id before texts are joined, so that only its texts move.
    return documents.select("doc_id", "text").join(
        F.broadcast(sample_by_hash(usable.where("toxic is not null"), "doc_id", TRAINING_DOCUMENTS)), "doc_id")


def held_out_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(labelled_documents(documents, read_table(spark, tables_dir, "labels")))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
