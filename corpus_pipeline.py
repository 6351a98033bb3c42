"""From raw documents to a training mix: the corpus operators, one after the other.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last one returns the training mix in its order. Repeated
rows, null and empty texts pass through the stages like others, an empty table stays empty,
and columns beside ``doc_id``, ``text`` and ``source`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stemtafel.llm.decontamination import drop_leaking_documents
from stemtafel.llm.frames import named, with_columns_last
from stemtafel.llm.lines import drop_repeated_lines
from stemtafel.llm.mixing import mix_documents
from stemtafel.llm.quality import keep_good_documents
from stemtafel.llm.similar_sets import keep_one_of_each_group
from stemtafel.session import run_dir
from stemtafel.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many documents repeat go; the documents stay, and ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs).select(*named(docs.columns))
    if "n_chars" not in docs.columns:
        return cleaned
    return with_columns_last(cleaned, {"n_chars": F.length("text").cast("long")}).select(*named(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left, in training order, with how much the mix takes of each document."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = run_dir(spark, f"pipeline-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
