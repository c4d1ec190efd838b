"""Merkle manifest of a dataset: a digest per document, per source and of all, with
a witness for every document that proves it belongs to the root.

A source's leaves are ordered and cut into aligned blocks.  A task streams through
its blocks and appends one leaf after the other.  Three neighbouring subtrees make
the next larger one; until then they are open, and each of their leaves carries a
partial witness: the digests beside its path so far.  When the siblings are
complete, the witness is extended by them.  The roots of the blocks are appended in
the same way to the tree above, and so on up to a single root.  No task holds more
than one block, however large a source is.

Leaves and digests are hashed as text: SHA-256 in lower-case hex.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tessera.operators.ordinal import with_row_ordinal
from tessera.session import new_work_dir, ship_package
from tessera.sources.tables import stored

FANOUT = 3
BLOCK_LEVELS = 7  # levels of a block: 2,187 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32  # bytes
BATCH_ROWS = 10_000  # rows that a task passes on at once


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or a
    dash if it is null."""
    texts = [value.cast("string") for value in fields.values()]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def digest_of(digests: list[bytes]) -> bytes:
    return sha256(b"".join(digests).hex().encode()).digest()


class Block:
    """Leaves appended one by one, with a growing witness for each."""

    def __init__(self) -> None:
        self.witnesses: list[list[bytes]] = []
        self.open: list[list[tuple[bytes, range]]] = [[]]  # by level: subtrees that lack siblings

    def append(self, digest: bytes) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append([])
        self.open[0].append((digest, range(leaf, leaf + 1)))
        level = 0
        while len(self.open[level]) == FANOUT:
            self.join_siblings(level)
            level += 1

    def join_siblings(self, level: int) -> None:
        """Make the open subtrees of a level one subtree of the next."""
        run, self.open[level] = self.open[level], []
        for k, (_, leaves) in enumerate(run):
            others = b"".join(digest for digest, _ in run[:k] + run[k + 1:])
            for leaf in leaves:
                self.witnesses[leaf].append(others)
        if level + 1 == len(self.open):
            self.open.append([])
        self.open[level + 1].append((digest_of([digest for digest, _ in run]), range(run[0][1].start, run[-1][1].stop)))

    def close(self, levels: int) -> bytes:
        """Root of a block of so many levels, whose last subtrees may lack siblings."""
        for level in range(levels):
            if self.open[level]:
                self.join_siblings(level)
        return self.open[levels][0][0]


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def append_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with each one's witness within its block (``siblings``) and, in the
    first row of a block, the block's root."""
    width = FANOUT**levels

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block, rows, done, schema = None, Block(), [], [], None

        def finish() -> None:
            root = block.close(min(levels, height(at[2])))
            done.extend((*row, b"".join(witness), None if k else root)
                        for k, (row, witness) in enumerate(zip(rows, block.witnesses)))

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([*batch.schema, ("siblings", pa.binary()), ("root", pa.binary())])
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                tree, position, size, digest = row[:4]
                if at != (tree, position - position % width, size):
                    if at:
                        finish()
                    at, block, rows = (tree, position, size), Block(), []
                block.append(digest)
                rows.append(row)
                if len(done) >= BATCH_ROWS:
                    yield flush()
                    done = []
        if at:
            finish()
            yield flush()

    schema = StructType([*nodes.schema, StructField("siblings", BinaryType()), StructField("root", BinaryType())])
    return (nodes.repartition("tree", F.floor(F.col("position") / width))
            .sortWithinPartitions("tree", "position").mapInArrow(fold, schema))


def witnesses(nodes: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with the witness of each (``siblings``), and the root of every tree.

    ``nodes`` starts with ``(tree, position, size, digest)``: positions count from 0
    within a tree of ``size`` nodes.  The second table has ``(tree, root)``.
    """
    width = FANOUT**levels
    done = stored(append_blocks(nodes, levels), f"{folder}/nodes")
    blocks = done.where(F.col("position") % width == 0)
    if blocks.where(F.col("size") > width).isEmpty():
        return done.drop("root"), blocks.select("tree", "root")
    above, roots = witnesses(blocks.select(
        "tree", F.floor(F.col("position") / width).alias("position"), F.ceil(F.col("size") / width).alias("size"),
        F.col("root").alias("digest")), f"{folder}/above", levels)
    above = above.select("tree", F.col("position").alias("block"), F.col("siblings").alias("rest"))
    whole = done.withColumn("block", F.floor(F.col("position") / width)).join(above, ["tree", "block"])
    return whole.select(*nodes.columns, F.concat("siblings", "rest").alias("siblings")), roots


def folded(digest: bytes, siblings: bytes, places: list[tuple[int, int]]) -> bytes:
    """Root that a leaf's digest leads to with its siblings, through trees in which
    it has the ``places`` (position, size)."""
    at = 0
    for position, size in places:
        while size > 1:
            k = position % FANOUT
            beside = min(FANOUT, size - position + k) - 1
            run = [siblings[at + j * DIGEST:at + (j + 1) * DIGEST] for j in range(beside)]
            digest, at = digest_of(run[:k] + [digest] + run[k:]), at + beside * DIGEST
            position, size = position // FANOUT, -(-size // FANOUT)
    return digest


MANIFEST = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
            "verified boolean")


def dataset_manifest(docs: DataFrame, presented: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` per row.

    ``leaf`` is the digest of the row's fields, ``subroot`` that of its source and
    ``root`` that of all sources, in order of their names with null first.  Within a
    source, leaves go by doc_id (null first) and then by digest.  ``proof_sha256`` is the digest of
    the witness.  ``presented`` is the text that someone presents as the document's,
    by default the stored one; ``folded_root`` follows from it and the witness, and
    ``verified`` says whether that is the root.  Repeated rows are leaves of their
    own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "manifest")
    fields = {name: F.col(name) for name in FIELDS}
    shown = fields | {"text": fields["text"] if presented is None else presented}
    leaves = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf_digest(fields).alias("digest"),
                                leaf_digest(shown).alias("shown")), f"{folder}/leaves")
    ordered = with_row_ordinal(leaves, ["source", "doc_id", "digest"], "row")
    sources = ordered.groupBy("source").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = stored(with_row_ordinal(sources, ["source"], "tree"), f"{folder}/sources")
    n_sources = sources.count()
    if not n_sources:
        return spark.createDataFrame([], MANIFEST)
    position = F.col("row") - F.col("first")
    nodes = (ordered.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("tree", position.alias("position"), "size", "digest", "doc_id", "shown"))
    leaves, subroots = witnesses(nodes, f"{folder}/source-trees", levels)
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                          F.lit(n_sources).cast("long").alias("size"), F.col("root").alias("digest"))
    sources, roots = witnesses(top, f"{folder}/top-tree", levels)
    root = F.lit(roots.first()["root"])
    sources = stored(sources.select(F.col("position").alias("tree"), F.col("digest").alias("subroot"),
                                    F.col("siblings").alias("rest")), f"{folder}/source-witnesses")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proofs, roots = [], []
            for shown, siblings, position, size, tree in zip(*[c.to_pylist() for c in batch.columns[4:]]):
                proofs.append(digest_of([siblings]))
                roots.append(folded(shown, siblings, [(position, size), (tree, n_sources)]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(proofs, pa.binary()), pa.array(roots, pa.binary())],
                ["doc_id", "leaf", "subroot", "root", "proof", "folded"])

    rows = (leaves.join(sources, "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "shown",
                    F.concat("siblings", "rest").alias("siblings"), "position", "size", "tree")
            .mapInArrow(check, "doc_id long, leaf binary, subroot binary, root binary, proof binary, folded binary"))
    text = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "proof", "folded")}
    return rows.select("doc_id", text["leaf"].alias("leaf"), text["subroot"].alias("subroot"), text["root"].alias("root"),
                       text["proof"].alias("proof_sha256"), text["folded"].alias("folded_root"),
                       (F.col("folded") == F.col("root")).alias("verified"))
