"""Each operator against a plain one-machine version on small made-up rows with
nulls, empty and long texts, ties and repeated rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import line_dedup, packing, quality, simhash, token_counts
from tessera.llm.vocabulary import default_tokenizer, vocabulary

SPACE = r"[\x20\x09-\x0D]"


def odd_texts(seed: int = 3) -> list:
    """Made-up texts: common lines, near copies, blanks, other scripts, control strings."""
    rng = random.Random(seed)
    words = ["the", "Don't", "naïve", "x2", "…", "中文", "end.", "<|endoftext|>", "#", "foo_bar", "\x1c", "12345"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(12)]
    texts = [None, "", " ", "\n\n", "\t a \x0b", "one", "same line here\n" * 6, "a b " * 3000]
    for _ in range(40):
        part = rng.choices(lines, k=rng.randint(1, 8))
        texts.append(rng.choice(["\n", "\n\n", " \n\t"]).join(part))
    long = " ".join(str(rng.randint(0, 900)) for _ in range(400))
    return texts + [long, long + " tail", long, long.replace(" 7", " 8", 1)]


@pytest.fixture()
def rows():
    return list(enumerate(odd_texts())) + [(5, "one")]


def test_token_counts_and_ids_equal_the_library(documents, rows):
    library = Tokenizer.from_file(default_tokenizer())
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in rows)
    got = token_counts.count_tokens(documents(rows), default_tokenizer(), 100).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(chr(rng.choice([rng.randint(1, 0x24f), rng.randint(32, 126)])) for _ in range(40))
        assert vocabulary(default_tokenizer()).ids(text).tolist() == library.encode(
            text, add_special_tokens=False).ids


def test_packing_round_trip(documents, rows):
    library = Tokenizer.from_file(default_tokenizer())
    packed = packing.pack_documents(documents(rows), default_tokenizer(), capacity=256)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces[r.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, len(ids), ids))
        assert r.length == len(ids)
    for i, text in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        copies = sum(i == other for other, _ in rows)
        got = sorted(pieces[i])
        assert [x for p in got[::copies] for x in p[2]] == want
        assert len(got) == copies * -(-len(want) // 256)
    total = 0
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
        total += at
    assert len(sequences) <= -(-total // 256) + 2
    joined = {r.sequence_id: r.ids for r in packing.packed_sequences(packed).collect()}
    assert all(np.frombuffer(joined[s], "<u4").tolist() == [x for p in sorted(parts) for x in p[2]]
               for s, parts in sequences.items())


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(1)
    lengths = np.array([rng.randint(1, 100) for _ in range(500)])
    got = packing.best_fit_decreasing(lengths, 100)
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        want[i] = 100 - min(fits) if fits else 0
        room.remove(min(fits)) if fits else None
        room.append((min(fits) if fits else 100) - lengths[i])
    assert got[1].tolist() == [want[i] for i in range(500)]
    assert got[0].max() + 1 == len(room)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures(documents, rows):
    for r in quality.quality_verdicts(documents(rows)).collect():
        text = dict(rows)[r.doc_id]
        want = plain_measures(text)
        assert tuple(r[1:6]) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def symbol_text(rng, symbols):
    """A made-up text of 60 words, of which so many start with a symbol."""
    words = [rng.choice("abcdefgh") * rng.randint(2, 7) + str(rng.random())[2:5] for _ in range(60)]
    return " ".join(words[symbols:] + ["#" + w for w in words[:symbols]])


def test_quality_thresholds_follow_the_source(spark):
    rng = random.Random(2)
    def text(symbols):
        return symbol_text(rng, symbols)
    # source b uses many symbols throughout; in source a that is unusual
    rows = ([(i, text(0), "en", "a") for i in range(300)] + [(1000 + i, text(40), "en", "b") for i in range(300)]
            + [(2000, text(40), "en", "a"), (2001, text(1), None, None)])
    got = {r.doc_id: r.kept for r in quality.quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [2000]


@pytest.mark.parametrize("size", [90, 600])
def test_quality_rejects_junk_that_is_a_third_of_its_source(spark, size):
    rng = random.Random(6)
    rows = [(i, symbol_text(rng, 0 if i % 3 else 40), "en", "a") for i in range(size)]
    got = quality.quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in got)


def test_quality_removes_rejected_documents_without_an_id(documents):
    rng = random.Random(7)
    good = [symbol_text(rng, 0) for _ in range(3)]
    rows = [(None, good[0]), (None, "too short"), (None, None), (1, good[1]), (2, "too short"), (None, good[2])]
    got = quality.keep_good_documents(documents(rows))
    assert got.columns == documents(rows).columns
    assert sorted(r.text for r in got.collect()) == sorted(good)


def test_simhash_groups(documents, rows):
    def plain(text):
        words = [w for w in re.split(SPACE + "+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {i: plain(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicate_groups(documents(rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == Counter(
        (i, f"{prints[i]:016x}", group[i]) for i, _ in rows)


def test_simhash_links_lose_no_pair(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        near = p
        for _ in range(5):
            near ^= 1 << rng.randrange(64)
            prints.add(near)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    got = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert {(r.a, r.b) for r in got} == {(a, b) for a in signed for b in signed
                                         if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup(documents, rows, batches):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.dedup_lines(documents(rows), batches).collect()
    assert Counter((r.doc.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in got) == want


def test_operators_take_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for result in (token_counts.count_tokens(docs, default_tokenizer()), packing.pack_documents(docs, default_tokenizer()),
                   quality.quality_verdicts(docs), simhash.near_duplicate_groups(docs), line_dedup.dedup_lines(docs)):
        assert result.collect() == []

