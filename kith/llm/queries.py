"""Named queries over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm import (
    byte_bpe,
    hash_ring,
    language_id,
    license_scan,
    maxscore,
    packing,
    phrases,
    pivot_index,
    quality_model,
    quality_rules,
    shingle_join,
    token_alignment,
    warc,
)
from kith.session import scratch_path, write_scratch

SHARDS = 40


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def remainder(divisor: int) -> Column:
    """The CRC-32 of ``doc_id`` as text modulo ``divisor``: deals documents into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4,096 words from all documents, near copies apart and sources mixed."""
    name = F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit(""))).alias("name")
    documents = _table(spark, root, "documents").select("doc_id", "source", "text", name)
    groups = shingle_join.join_similar_texts(documents.select("name", "text"), key="name")
    clusters = groups.select("name", F.col("component_id").alias("cluster")).dropDuplicates(["name"])
    measured = packing.count_words(documents, keep=["doc_id", "source", "name"])
    return packing.pack_texts(measured.join(clusters, "name"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return shingle_join.join_similar_texts(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents from a model of the labelled ones; a third is held out."""
    documents = _table(spark, root, "documents")
    taught = _table(spark, root, "labels").where(remainder(3) != 1)
    weights = quality_model.train_quality_model(documents, taught)
    scored = quality_model.score_quality(documents, weights, keep=["doc_id"])
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, compression ratios and the verdict of the quality rules for all documents."""
    measured = quality_rules.measure_texts(_table(spark, root, "documents"), keep=["doc_id"])
    return quality_rules.apply_rules(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "n_chunks", "n_bad_chunks",
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its near duplicates' number and group."""
    return pivot_index.near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents from a model of the tagged ones; a quarter is held out."""
    documents = _table(spark, root, "documents")
    model = language_id.train_language_model(documents.where(remainder(4) != 2))
    found = language_id.identify_language(documents, model, keep=["doc_id"])
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most (the law ``rows``)."""
    placed = hash_ring.assign_shards(_table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan_licenses(_table(spark, root, "documents"), license_scan.notices(spark))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to plain WARC archives, read these back in splits and describe each page's record."""
    path = scratch_path(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), path, compression="none")
    return warc.describe_pages(warc.read_warc(spark, path))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the decoded bytes.

    ``tokenizers`` is the folder of the rank file, by default that in ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, root, "documents"), ranks, keep=["doc_id"])
    decoded = byte_bpe.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def align_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, weighed by the whole corpus.

    ``tokenizers`` is the folder of the vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a = token_alignment.byte_level_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    b = token_alignment.piece_tokens(os.path.join(folder, "piece_bpe_32k.model"))
    aligned = token_alignment.align_texts(_table(spark, root, "documents"), a, b, keep=["doc_id"])
    aligned = write_scratch(aligned, "alignment")
    counts = write_scratch(token_alignment.count_linked_pairs(aligned, len(b.tokens)), "linked-pairs")
    return token_alignment.describe_alignment(aligned, counts, len(a.tokens), len(b.tokens))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most of the time."""
    return phrases.mine_collocations(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner product."""
    embeddings = _table(spark, root, "embeddings")
    return maxscore.search_vectors(embeddings, embeddings.where("vec_id % 100 = 0"))
