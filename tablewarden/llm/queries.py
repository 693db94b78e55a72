"""One function (spark, data_dir) for each operator, over a folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import benchmark_overlap, importance, language_model, manifest, nearest_vectors, packing, page_text, quality_model, quality_rules, repeated_passages, sharding, similar_texts, toxicity
from tablewarden.llm.tables import checkpointed, fold, text_key
from tablewarden.llm.text_statistics import COUNTS
from tablewarden.llm.tokens import WordEncoder, shared_encoder
from tablewarden.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document, and whether its label was held out from fitting."""
    scored = quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    held_out = fold(F.col("doc_id"), quality_model.FOLDS) == quality_model.HELD_OUT
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("document.doc_id", *COUNTS, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity score of every document, and whether its label was held out from fitting."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    held_out = fold(F.col("doc_id"), toxicity.FOLDS) == toxicity.HELD_OUT
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def word_encoder() -> WordEncoder:
    """The word tokenizer in the folder that TOKENIZER_DIR names in every Python process."""
    return shared_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens with an even mixture of sources."""
    return packing.pack(read_table(spark, data_dir, "documents"), word_encoder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return placed.select(
        "document.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", page_text.main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of similar texts and the number of texts it is linked to."""
    joined = similar_texts.join_similar(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    named = checkpointed(joined.select("document.doc_id", "class_key", "n_links"))
    classes = named.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "class_key").select("doc_id", "class_id", "class_size", "n_links")


def repeated_passages_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, as word spans [start, end)."""
    found = repeated_passages.find_repeats(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    earlier = F.col("earlier_document.doc_id").alias("earlier_doc_id")
    return found.select("document.doc_id", F.col("start").alias("start_word"), F.col("end").alias("end_word"), earlier)


def benchmark_items_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and their similarity."""
    docs = read_table(spark, data_dir, "documents")
    found = checkpointed(benchmark_overlap.find_items(docs, read_table(spark, data_dir, "benchmark")))
    named = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return named.join(found, "key").select("doc_id", "item_id", "start", "size", "distance", "similarity")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus' own n-gram model predicts each document."""
    scored = language_model.score_documents(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return scored.select("document.doc_id", "n_words", "log_score", "perplexity")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its importance weight for the benchmark's kind of text, and the rank of the drawn quarter."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    drawn = importance.draw_like(docs, benchmark, percent=25, seed=7, carry=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest tree over all documents, by language, with a proof per document.

    To show that changes are noticed, one document in seven claims to have one character more than it has.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = manifest.leaf_digest(*map(F.col, fields))
    changed = manifest.leaf_digest(*[F.col(name) + 1 if name == "n_chars" else F.col(name) for name in fields])
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).otherwise(leaf).alias("claimed"))
    return manifest.build_manifest(leaves, "lang", "doc_id", "leaf", "claimed").drop("lang", "claimed")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors.find_nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
