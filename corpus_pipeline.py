"""From raw documents to training sequences: filter, deduplicate, decontaminate, sanitise and pack a corpus.

``run(spark, data_dir)`` takes the ``documents`` table through ``STAGES``. Every stage's result is written to the
cluster's shared checkpoint folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from calora.llm.decontamination import benchmark_overlap
from calora.llm.disclosure import sanitise
from calora.llm.packing import pack
from calora.llm.shingle_join import near_duplicate_groups
from calora.llm.storage import stored
from calora.llm.toxicity import fit, toxicity

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below ``TOXIC``."""
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity(docs, model).where(f"toxicity < {TOXIC}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data and the terms that disclose it replaced in their texts."""
    clean = sanitise(docs)
    return clean.withColumn("text", clean["clean_text"]).selectExpr(*[c if c != "n_chars" else "cast(length(text) as bigint) n_chars" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as token sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
