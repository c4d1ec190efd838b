"""Token counts of whole texts without building their token ids.

A text splits into pre-tokens, which the vocabulary encodes independently.  The
number of pieces is found once per distinct pre-token of a block of documents
and joined to each document's pre-token frequencies; the weighted sum is the
document's count.  Everything happens where the documents are read: moving one
row per document and pre-token between machines would cost several times the
input, counting a frequent pre-token again in each task costs almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vocabulary import Vocabulary, default_tokenizer, vocabulary
from tessera.session import ship_package
from tessera.sources.tables import read_table

BLOCK_CHARS = 8_000_000  # characters whose pre-token frequencies are held at once


def block_counts(texts: list[str], vocab: Vocabulary) -> list[int]:
    """Token counts of a block of texts."""
    frequencies = [vocab.pre_tokens(t) for t in texts]
    vocab.learn(set().union(*frequencies))
    pieces = vocab.pieces.__getitem__
    return [sum(map(int.__mul__, map(pieces, f), f.values())) for f in frequencies]


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into runs of at most ``limit`` characters, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield texts[start:]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs``.

    Null texts count as empty: no bytes, no tokens.  Special tokens are neither
    added nor escaped: their text inside a document is one token, the library's
    default.  Repeated rows give a row each; an empty table gives none.
    """
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = [n for block in blocks(texts) for n in block_counts(block, vocab)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(compute, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_length(text: Column, tokenizer_file: str) -> Column:
    """A text's number of tokens as a column, 0 for null.  It encodes the text, which
    takes less time than counting pre-tokens and memory for one text's ids."""
    def lengths(texts: pd.Series) -> pd.Series:
        vocab = vocabulary(tokenizer_file)
        return pd.Series([len(vocab.ids(t)) for t in texts], dtype="int64")

    return F.pandas_udf(lengths, "long")(F.coalesce(text.cast("string"), F.lit("")))


def token_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer())
