"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, words
padded with blanks) in order. A document's distance to a language is the sum,
over the document's own profile, of how far each n-gram stands from its place
in the language's profile; an n-gram missing there costs the maximum. The
nearest language wins, ties going to the language name that sorts first.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import crc_remainder, over_columns, read_table, sample_by_hash

PROFILE_SIZE = 400
#: Labelled documents read per language when profiles are learned.
TRAINING_DOCUMENTS = 1000
UNDETERMINED = "und"
#: Texts that score less are too far from every profile to be in a learned language. Labelled German, English,
#: French and Spanish documents score 0.41 or more; other languages and random letters score 0.36 or less.
LEAST_SCORE = 0.38
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LETTER = re.compile("[A-Za-z]")


def ngram_profile(texts: list[str], size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams of ``texts`` as integers, most frequent first, ties by value."""
    joined = " ".join(_NOT_LETTERS.sub(" ", text.lower()) for text in texts)
    code = np.frombuffer(f" {joined.strip()} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    if len(code) < 3:
        return np.zeros(0, np.int64)
    pairs = (code[:-1] << 21) | code[1:]
    triples = (pairs[:-1] << 21) | code[2:]
    # An n-gram that reaches across a blank would join two words; drop it.
    triples = triples[code[1:-1] != 32]
    grams = np.concatenate([code[code != 32], pairs, triples])
    grams.sort()
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(starts, len(grams)))
    return grams[starts[np.argsort(-counts, kind="stable")[:size]]]


class RankProfiles:
    """Language profiles laid out for one lookup per n-gram."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([profiles[x] for x in self.languages] or [np.zeros(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), column] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        # Some numbers and signs pass as word characters, but only letters have a language.
        own = ngram_profile([text]) if text and (_LETTER.search(text) or any(map(str.isalpha, text))) else np.zeros(0, np.int64)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        ranks = self.ranks[at]
        places = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        return self.languages[int(places.argmin())], float(1 - places.min() / (PROFILE_SIZE * len(own)))


def learn_profiles(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> RankProfiles:
    """One profile per value of ``lang`` from up to ``per_language`` documents each.

    Null languages and texts are left out. The chosen documents depend only on
    their ids; they are chosen first, so that no other text moves.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", "text")
    ids = usable.select("doc_id", "lang")
    texts: dict[str, list[str]] = {}
    for language in sorted(row[0] for row in ids.select("lang").distinct().collect()):
        chosen = sample_by_hash(ids.where(F.col("lang") == language), "doc_id", per_language).distinct()
        # At most ``per_language`` ids.
        texts[language] = [row["text"] for row in usable.join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("doc_id", "text").select("text").collect()]
    return RankProfiles({language: ngram_profile(x) for language, x in texts.items()})


def identify_language(documents: DataFrame, profiles: RankProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) per row. Null, empty or letterless text gives ``und`` and 0."""
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict(frame: pd.DataFrame) -> pd.DataFrame:
        found = [shared.value.predict(text) for text in frame["text"]]
        return pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return documents.select("doc_id", "text").mapInPandas(
        lambda frames: over_columns(frames, predict), "doc_id long, lang_pred string, score double")


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from the two thirds that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False))
    found = identify_language(documents, learn_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
