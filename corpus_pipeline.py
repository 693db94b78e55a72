"""Turn a folder's documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before kept.
``run`` writes every stage's result to the shared folder and reads it back for the next one, so a
lost executor costs at most the stage at hand. Whatever a stage leaves besides its result is removed
once that is written, and so is the result of the stage before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import benchmark_overlap, packing, quality_rules, repeated_passages, similar_texts
from tablewarden.llm.queries import word_encoder
from tablewarden.llm.tables import stored, temporary_tables
from tablewarden.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules refuse."""
    return quality_rules.judge(docs).where("kept").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of equal or similar texts."""
    return similar_texts.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of all documents but the first that has them."""
    return repeated_passages.drop_repeats(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return benchmark_overlap.without_items(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    return packing.pack(docs, word_encoder)


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the pieces of the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    before: list[str] = []
    for name, stage in STAGES:
        with temporary_tables(spark) as folders:
            folders += before
            docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
            before = [folders.pop()]
    return docs
