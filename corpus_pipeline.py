"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table, stored
from groundtrack.llm.decontamination import find_passages
from groundtrack.llm.language import LEAST_SCORE, identify_language, learn_profiles
from groundtrack.llm.near_copies import link_near_copies
from groundtrack.llm.segmentation import read_model, segment
from groundtrack.llm.toxicity import THRESHOLD, labelled_documents, learn_toxicity, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = learn_toxicity(labelled_documents(docs, read_table(spark, sf_dir, "labels")))
    return _without(docs, score_toxicity(docs, model).where(F.col("score") >= THRESHOLD))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near enough to a learned language; other languages, gibberish and texts without a letter go.

    Where no document names its language, nothing can be learned and all stay.
    """
    profiles = learn_profiles(docs)
    return _without(docs, identify_language(docs, profiles).where(F.col("score") < LEAST_SCORE)) if profiles.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams overlap by 0.8 or more."""
    groups = link_near_copies(docs, size=5, percent=80)
    kept = _without(docs, groups.where("component_id <> doc_id"))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_passages(docs, read_table(spark, sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return segment(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
