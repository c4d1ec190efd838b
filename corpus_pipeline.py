"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept, as a table of documents, and writes its
own result, so a failed run can be taken up at the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_dedup import dedup_lines
from tessera.llm.mixing import mix_corpus
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_good_documents
from tessera.llm.simhash import one_per_group
from tessera.llm.vocabulary import default_tokenizer
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs).select(docs.columns)


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return dedup_lines(docs).select([new.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs, shingle_words=3, max_bits=3).select(docs.columns)


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that domains, languages and sources have their weights; a
    document drawn for two epochs is there twice."""
    return mix_corpus(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and place every document in sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
