"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence that it leaves the least room in.  A segment tree over
the remaining capacities finds that sequence in logarithmic time.

A corpus is packed in groups of a few thousand sequences.  Pieces are dealt to
the groups by a hash of their content, so every group sees the same mix of
lengths and wastes at most a fraction of one sequence more than one global
packing would.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vocabulary import default_tokenizer, vocabulary
from tessera.session import ship_package
from tessera.sources.tables import read_table

SEPARATOR_ID = 0
GROUP_BYTES = 8_000_000  # bytes of text whose pieces are packed together
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """The open sequences by remaining capacity, under a segment tree.

    Leaf c holds the sequences with c places left; an inner node tells whether
    any leaf below it holds one.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, sequence: int) -> None:
        self.at[remaining].append(sequence)
        node = self.size + remaining
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (remaining capacity, sequence) with the least
        capacity of at least ``length``, or None."""
        node = self.size + length
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        remaining = node - self.size
        sequence = self.at[remaining].pop()
        if not self.at[remaining]:
            self.filled[node] = 0
            node >>= 1
            while node and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = 0
                node >>= 1
        return remaining, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; sequences are filled from 0 on
    without gaps.  Every length must lie between 1 and ``capacity``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_sequences, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_sequences.take_tightest(length)
        if found is None:
            found, used = (capacity, used), used + 1
        remaining, sequence = found
        sequences[i], offsets[i] = sequence, capacity - remaining
        if remaining > length:
            open_sequences.add(remaining - length, sequence)
    return sequences, offsets


def cuts(n: int, capacity: int) -> list[int]:
    """Piece boundaries of a document of n tokens: full pieces, what is left
    over first."""
    first = n % capacity or min(n, capacity)
    return [0, *range(first, n + 1, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids, copy)``: every document's token ids and
    the separator, cut only when longer than ``capacity``.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  ``copy`` tells equal pieces apart; which
    of them has which number makes no difference."""
    ship_package(docs.sparkSession)
    schema = f"{PIECE_SCHEMA}, copy long"
    names = [f.split()[0] for f in schema.split(", ")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, copies = vocabulary(tokenizer_file), Counter()
        task = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = np.append(vocab.ids(text.as_py()), SEPARATOR_ID).astype("<u4")
                    bounds = cuts(len(ids), capacity)
                    content = doc_id, crc32(ids)
                    copies[content] += 1
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes(), task + copies[content])
                             for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
            .mapInArrow(compute, schema))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Place every document's pieces: ``(doc_id, piece, start, length, ids,
    sequence_id, offset)``, one row per piece.

    Null and empty texts are a lone separator.  Repeated rows are packed as
    often as they occur.  An empty table gives no rows.
    """
    total = docs.select(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    groups = total // group_bytes + 1

    def place(table: pa.Table) -> pa.Table:
        sequences, offsets = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        ids = sequences + (table.column("pack_group")[0].as_py() << 32)
        return (table.drop_columns("pack_group").append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offsets)))

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids", "copy"), F.lit(groups))
    return (tokenized_pieces(docs, tokenizer_file, capacity).withColumn("pack_group", dealt).drop("copy")
            .groupBy("pack_group")
            .applyInArrow(place, f"{PIECE_SCHEMA}, sequence_id long, offset long"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the token ids of each sequence in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts.alias("parts"))
            .select("sequence_id", "length", F.aggregate(
                "parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
