"""Very long blanks, many equal rows, repeated ids and sources that grow by one document."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import line_dedup, mixing, packing, quality
from tessera.llm.vocabulary import default_tokenizer


def test_long_white_space_is_packed_with_the_ids_of_the_library(documents):
    library = Tokenizer.from_file(default_tokenizer())
    texts = ["a" + " " * 2_000_000 + "b", "a" + "\n" * 2_000_000 + "b", "c " * 60_000]
    got = packing.pack_documents(documents(list(enumerate(texts))), default_tokenizer()).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.ids) for r in got if r.doc_id == i)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [0]


def test_equal_rows_spread_over_the_groups(documents):
    rows = documents([(1, "the same text in every row")] * 2000)
    packed = packing.pack_documents(rows, default_tokenizer(), group_bytes=2600).collect()
    groups = Counter(r.sequence_id >> 32 for r in packed)
    assert len(packed) == 2000 and len(groups) > 15 and max(groups.values()) < 300


def test_rows_with_one_id_lose_only_lines_of_other_documents(documents):
    rows = [(1, "first line of all\nkept by one"), (2, "first line of all\nonly in the second"), (2, "another text here\nfirst line of all"),
            (3, "first line of all\nlast line of three"), (3, "first line of all\nlast line of three")]
    got = Counter((r.doc.doc_id, r.kept_text, r.n_dropped) for r in line_dedup.dedup_lines(documents(rows)).collect())
    assert got == Counter([(1, rows[0][1], 0), (2, "only in the second", 1), (2, "another text here", 1)]
                          + [(3, "last line of three", 1)] * 2)


@pytest.mark.parametrize("size", [2, 20, 199, 200, 201])
def test_a_source_of_any_size_is_judged_by_its_own_habits(spark, size):
    rng = random.Random(size)

    def text(symbols):
        words = [rng.choice("abcdefgh") * rng.randint(2, 7) + str(rng.random())[2:5] for _ in range(60)]
        return " ".join("#" * (k < symbols) + w for k, w in enumerate(words))

    rows = [(i, text(40), "en", "symbols") for i in range(size)] + [(1000 + i, text(0), "en", "plain") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert all(r.kept for r in quality.quality_verdicts(docs).collect())


def test_mixing_leaves_texts_where_they_are(spark, scratch):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(1, 50), rng.choice(["en", "de"]), rng.choice("abc")) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_corpus(docs)
    assert 0 < mixed.select(F.count("text")).first()[0]
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
