"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept:

1. toxicity: documents that the toxicity model rejects go.
2. language: documents in none of the known languages go.
3. near_duplicates: one document of each group of near-duplicates stays.
4. mixing: sources are drawn to more even weights; small ones repeat, none loses a document.
5. packing: token pieces are packed into sequences of 4096 tokens.

All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, near_duplicates, packing, toxicity
from tidemark.llm.common import load, store
from tidemark.llm.queries import vocabulary


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. The model learns from the
    labelled documents among ``docs``."""
    model = toxicity.train_from_labels(docs, load(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the documents are labelled with."""
    return language.drop_unidentified(docs, language.learn_prototypes(docs))


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group that shares 80 percent of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents by source, weighed in tokens; those of small sources up to twice.
    Null sources count as one more source."""
    counted = mixing.with_token_counts(docs, vocabulary("word_bpe_49k.json"), "_tokens")
    return mixing.mix_sources(counted, F.col("_tokens"), draw_col="_draw").select(docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token pieces of all documents."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity_stage),
    ("language", language_stage),
    ("near_duplicates", near_duplicates_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every result but the last is stored."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
