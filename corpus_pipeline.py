"""Prepare a document collection for language-model training, stage by stage.

Every stage is written as Parquet before the next one reads it, so a failed run
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.llm import blocks, language, leaks, packing, repeats, similar

STAGES = [
    ("language", language.keep_known_languages),
    ("near copies", similar.keep_one_of_each),
    ("repeated passages", repeats.cut_repeated_passages),
    ("benchmark leaks", leaks.drop_leaked),
    ("packing", packing.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed token pieces."""
    docs = blocks.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = blocks.materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
