"""From raw documents to training sequences: filter, deduplicate, redact, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.llm import near_duplicates, packing, quality_rules, secret_scan, source_mixing
from thermograph.llm.tables import documents
from thermograph.llm.tokenizing import tokenizer_path
from thermograph.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share most of their runs of five words."""
    return near_duplicates.keep_one(docs, n_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts masked."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.draw_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids, each from one document."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each reads what the one before it has written."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
