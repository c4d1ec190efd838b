"""Archives of other writers, one document per group, and the whole corpus pipeline."""

import gzip
import random
from collections import defaultdict

import corpus_pipeline
import numpy as np

from tessera.llm import quality, simhash, warc


def test_members_with_several_records_and_bad_lengths(spark, scratch):
    # made-up archive: one member of three records, one with a bad length, one plain record
    records = [warc.warc_record(i, None, b"page %d" % i, "", None) for i in range(6)]
    bad = records[3].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: x", 1).replace(b"Content-Length: ", b"Content-Length: x")
    with open(f"{scratch}/other.warc.gz", "wb") as f:
        f.write(gzip.compress(b"".join(records[:3])) + gzip.compress(bad) + gzip.compress(records[4]) + records[5])
    got = sorted((r.record_id, bytes(r.payload)) for r in warc.read_archives(spark, scratch, split_bytes=100).collect())
    assert got == [(f"<urn:page:{i}>", b"page %d" % i) for i in (0, 1, 2, 4)]


def test_pages_without_an_id_and_an_empty_table(spark, scratch):
    long = "x" * 200
    rows = [(None, None, long), (3, "http://a/ b", long), (4, None, long), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_report(spark, scratch).collect())
    assert got == [(0, 0, "response", None), (0, 200, "response", None), (3, 200, "response", None), (4, 200, "revisit", 3)]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/none/pages.parquet")
    assert warc.archive_report(spark, f"{scratch}/none").collect() == []


def made_text(rng, words=120):
    return "\n".join(" ".join(f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.randint(10, 999)}" for _ in range(words // 4))
                     for _ in range(4))


def test_one_document_of_each_group_stays(documents):
    rng = random.Random(4)
    a, b = made_text(rng), made_text(rng)
    rows = documents([(5, a), (2, a), (9, a), (1, b), (None, b), (7, None), (8, "")])
    assert sorted(str(r.doc_id) for r in simhash.one_per_group(rows).collect()) == ["1", "2", "7", "None"]


def test_columns_named_like_those_of_the_verdicts(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(1, made_text(rng), "en", "a", 0, "k"), (2, "short", "en", "a", 0, "k")],
                                 "doc_id long, text string, lang string, source string, rejected_id int, rejected_key string")
    assert [tuple(r)[0] for r in quality.keep_good_documents(docs).collect()] == [1]


def test_pipeline_from_documents_to_sequences(spark, scratch):
    rng = random.Random(6)
    texts = [made_text(rng) for _ in range(60)]
    shared = "a line of words that many documents share"
    rows = [(i, f"{shared}\n{t}", "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, f"{shared}\n{texts[i]}", "en", "a", 1) for i in range(10)] + [(200, "too short", "en", "a", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    chosen = {r.doc_id for r in pieces}
    assert len(chosen) > 30 and chosen <= set(range(60))  # no copies, nothing short
    sequences = defaultdict(list)
    for r in pieces:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
