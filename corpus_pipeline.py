"""Turns raw documents into packed training rows, stage by stage.

Every stage is a function of ``(spark, docs, root)``: it gets what the stage
before it kept and may read other tables of the folder ``root``. ``run`` writes
each stage's result as Parquet below the shared checkpoint folder and reads it
back, so a lost executor costs one stage's tasks and not the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.llm.decontamination import find_benchmark_items
from portflow.llm.jobs import GOOD_SCORE
from portflow.llm.line_quality import learn_quality, quality_score
from portflow.llm.simhash_dedup import near_duplicate_groups
from portflow.llm.source_mixing import mix_sources, tempered_weights
from portflow.llm.token_packing import pack_tokens
from portflow.session import read_table, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    model = learn_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return docs.where(quality_score(model, "text") >= GOOD_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    The ids to drop grow with the documents, so they are sorted in, not broadcast.
    """
    repeats = near_duplicate_groups(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(repeats.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin documents until each source's share follows the square root of its size."""
    return mix_sources(docs, tempered_weights(docs))


def pack_rows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into rows of 2,048 ids."""
    return pack_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("packing", pack_rows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``root``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
