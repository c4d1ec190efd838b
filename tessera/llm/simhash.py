"""Near-duplicate groups by SimHash.

Fingerprint: one bit per bit position of the 64-bit hashes of a text's word
shingles, set when more than half of the hashes have it set.

Links: two texts are linked when their fingerprints differ in at most three
bits.  To find the links without comparing all pairs, a fingerprint is mapped
to the number of set bits (0, 1 or 2) in each of its 32 two-bit segments.  The
Manhattan distance of two such count vectors never exceeds the number of
differing bits.  The 32 coordinates are dealt into six blocks; a distance of
three touches at most three blocks, so linked vectors agree on some three whole
blocks.  Each choice of three blocks is a grid whose cells hold the vectors that
agree there.  Pairs in one cell are held against the Manhattan distance and then
compared bit by bit.

Equal fingerprints are reduced to one row first, so copies never pair up.  A
distinct fingerprint has at most 43,744 others within three bits, whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import shared_dir, ship_package
from tessera.sources.tables import read_table

HASH_SEED = 42
LOW_BITS = 0x5555555555555555  # the lower bit of each two-bit segment
# row b: the eight bits of byte value b, lowest first
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                          bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text
    shorter than a shingle is one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    cuts = map(slice, starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts),
                             repeat(HASH_SEED)), np.uint64, len(words) - width + 1)
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.bincount(columns[:, k], minlength=256) for k in range(8)]) @ BYTE_BITS
    bits = counts.reshape(64) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` per row of ``docs``, fp as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_fingerprint(t.as_py(), shingle_words)
                               for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, fp long"))


def segment_counts(fp: Column) -> Column:
    """Set bits per two-bit segment in unary code (0: 00, 1: 01, 2: 11), so that
    the Manhattan distance of two count vectors is the number of bits in which
    their codes differ."""
    low, shifted = F.lit(LOW_BITS), F.shiftrightunsigned(fp, 1)
    one_or_more = fp.bitwiseOR(shifted).bitwiseAND(low)
    both = fp.bitwiseAND(shifted).bitwiseAND(low)
    return one_or_more.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks, one per choice of the blocks that a pair within
    ``max_bits`` leaves untouched."""
    blocks = 2 * max_bits
    members = [sum(3 << 2 * k for k in range(32) if k % blocks == b) for b in range(blocks)]
    masks = [sum(members[b] for b in chosen) for chosen in combinations(range(blocks), max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct_fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``(a, b)`` with a < b of distinct ``fp`` values that differ in
    1 to ``max_bits`` bits."""
    masks = F.array(*[F.lit(m) for m in grid_masks(max_bits)])
    cells = (distinct_fps.select("fp", segment_counts(F.col("fp")).alias("counts"))
             .select("fp", "counts", F.posexplode(masks).alias("grid", "mask"))
             .select("fp", "counts", "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell")))
    a, b = cells.alias("a"), cells.alias("b")
    near = F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_bits
    same = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    return (a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.fp") < F.col("b.fp")) & near & same)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the
    smallest doc_id that can be reached over links, the row's own included.
    Null and blank texts have fingerprint zero and are linked like any other.
    Rows with a null doc_id keep their fingerprint and get the component of the
    others with it, or null if there are none.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    known = classes.where(F.col("first").isNotNull())
    ends = known.select(F.col("fp"), F.col("first"))
    edges = (linked_fingerprints(known.select("fp"), max_bits)
             .join(ends.toDF("a", "src"), "a").join(ends.toDF("b", "dst"), "b"))
    components = connected_components(docs.sparkSession, edges)
    labelled = (classes.join(components.withColumnRenamed("vertex", "first"), "first", "left")
                .select("fp", F.coalesce("component", "first").alias("component_id")))
    return prints.join(labelled, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their group, with all
    their columns.  Rows without a doc_id stay."""
    copies = near_duplicate_groups(docs, shingle_words, max_bits).where("component_id <> doc_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti")


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
