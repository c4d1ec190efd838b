"""The manifest against one built level by level on one machine."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def plain_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and the siblings of each from the leaf upwards."""
    proofs, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for digest, below in run:
                for i in below:
                    proofs[i] += [d for d, other in run if other is not below]
        nodes = [(plain_hash(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def plain_leaf(row):
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def made_rows(sizes, seed=1):
    rng, rows = random.Random(seed), []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "é\n中", "a\nb" * rng.randint(0, 9), str(rng.random())])
            rows.append((len(rows), source, rng.choice(["en", None]), rng.choice([None, 5]), text))
    rng.shuffle(rows)
    return rows


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest int, tree string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 1, "b": 1, "a": 30, "é": 9, "Z": 83}, {"x": 2, "y": 3}])
@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest(spark, sizes, levels):
    rows = made_rows(sizes)
    want, tops = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted(r for r in rows if r[1] == source)
        leaves = [plain_leaf(r) for r in mine]
        subroot, proofs = plain_tree(leaves)
        tops.append(subroot)
        want |= {r[0]: [leaf, subroot, len(tops) - 1, p] for r, leaf, p in zip(mine, leaves, proofs)}
    root, above = plain_tree(tops)
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], SCHEMA)
    shown = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.dataset_manifest(docs, shown, levels).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        leaf, subroot, source, proof = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, plain_hash(*proof, *above[source]))
        changed = r.doc_id % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == root) == (not changed)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(None, "a", None, None, "x")] * 2 + [(3, "a", None, None, "y")] * 3 + [(3, "a", None, None, "z")]
    got = manifest.dataset_manifest(spark.createDataFrame([(*r, 1, "t") for r in rows], SCHEMA)).collect()
    leaves = ([plain_leaf(rows[0])] * 2 + sorted([plain_leaf(rows[2])] * 3 + [plain_leaf(rows[5])]))
    root, proofs = plain_tree(leaves)
    assert Counter((r.leaf, r.root, r.proof_sha256, r.verified) for r in got) == Counter(
        (leaf, root, plain_hash(*proof), True) for leaf, proof in zip(leaves, proofs))


def test_an_empty_table_gives_no_rows(spark):
    got = manifest.dataset_manifest(spark.createDataFrame([], SCHEMA))
    assert got.collect() == [] and got.columns[0] == "doc_id"
