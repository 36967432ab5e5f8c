"""Prepares a training corpus: removes toxic documents, near duplicates,
repeated passages and benchmark leaks, then packs the rest into sequences.

Run it with ``run(spark, data_dir)``, where ``data_dir`` holds the tables
``documents``, ``labels`` and ``benchmark`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingfx.llm.decontamination import benchmark_overlap
from ratingfx.llm.documents import without
from ratingfx.llm.near_duplicates import near_duplicate_groups
from ratingfx.llm.packing import default_tokenizer, packed
from ratingfx.llm.repeated_passages import without_repeated_passages
from ratingfx.llm.toxicity import fit_toxicity, without_toxic
from ratingfx.session import new_run_dir, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic by a model learned from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, near_duplicate_groups(docs).where("not kept"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each repeated passage left only where it comes first."""
    return without_repeated_passages(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, benchmark_overlap(docs, benchmark).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all remaining documents in training sequences."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_repeated_passages", remove_repeated_passages),
    ("remove_benchmark_leaks", remove_benchmark_leaks),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written as
    Parquet to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, name))
    return docs
