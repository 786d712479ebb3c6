"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stages before it kept, and the folder of
the input tables. Its result is written and read again before the next stage, so a lost
executor costs at most one stage. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicscore.llm.decontamination import drop_contaminated
from civicscore.llm.line_chunks import remove_repeated_passages
from civicscore.llm.near_duplicates import drop_near_duplicates
from civicscore.llm.packing import pack_documents
from civicscore.llm.quality import keep_good_documents
from civicscore.llm.tokens import tokenizer_path
from civicscore.session import materialize
from civicscore.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality policy for web text."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds; those with nothing left go."""
    return remove_repeated_passages(docs).where(r"text rlike '\\S'")


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, from the table of documents to packed sequences."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
