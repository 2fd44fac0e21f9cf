"""Packaged training-data jobs: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    sharding,
    token_counts,
    toxicity,
    warc,
    wrappers,
)
from tidemark.llm.common import crc_fold, load, store
from tidemark.session import new_run_dir


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from two thirds of the labels."""
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    docs = load(spark, data_dir, "documents")
    model = toxicity.train_from_labels(docs, load(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a cluster of 24 shards, and its shard if one is added."""
    cluster = sharding.even_cluster(regions=2, racks=3, shards=4)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, "doc_id", cluster)
    grown = sharding.shard_of(F.col("doc_id"), sharding.grown(cluster))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draws of a more even mix of sources that still uses every document."""
    docs = load(spark, data_dir, "documents")
    tokens = packing.token_lengths(F.col("text"), vocabulary("word_bpe_49k.json")) + 1
    counted = store(docs.select("doc_id", "source", tokens.alias("n")), "token-counts")
    mixed = mixing.mix_sources(counted, F.col("n"))
    return mixed.select("doc_id", "source", "draw.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by prototypes that learn from four fifths of them."""
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    docs = load(spark, data_dir, "documents")
    prototypes = language.learn_prototypes(docs.where(~held_out))
    found = language.identify_language(F.col("text"), prototypes)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    rule = near_duplicates.NearDuplicates(shingle_words=3, percent=85)
    return near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"), rule)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), limit=512)
    return counted.drop("text")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = wrappers.extract_main_text(load(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return packing.pack_documents(
        load(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), capacity=4096, end_id=1
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written into web archives, equal ones once, and read back."""
    urn = "urn:page:"
    pages = load(spark, data_dir, "pages")
    path = new_run_dir(spark, "page-archives")
    warc.write_archives(warc.records_of(pages, "page_id", F.col("html").cast("binary"), F.col("url"), urn), path)
    full = warc.read_archives(spark, path).where("record_type = 'response'")
    full = full.withColumn("payload_digest", warc.sha1_base32(F.col("payload"))).drop("payload", "target_uri")
    again = warc.read_archives(spark, path, full.columns).where("record_type = 'revisit'")
    kind = pages.schema["page_id"].dataType

    def page(name: str) -> Column:
        return F.substring(F.col(name), F.lit(len(urn) + 1), F.char_length(name)).cast(kind)

    return full.unionByName(again).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
