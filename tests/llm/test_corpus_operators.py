"""Mixing, chat formatting, archives, fingerprints and personal data on small
made-up rows."""

import gzip
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import chat, mixing, order_minhash, personal_data, warc
from tessera.llm.token_counts import token_length
from tessera.llm.vocabulary import default_tokenizer

DOC = "doc_id long, text string, lang string, source string"


def test_budget_goes_to_siblings_before_other_branches(spark):
    # en/a is short: en/b takes over what it leaves; de is short as a whole
    supply = spark.createDataFrame([("en", "a", 10), ("en", "b", 1000), ("de", "a", 50), (None, "a", 1000)],
                                   "lang string, source string, supply long")
    got = mixing.leaf_budgets(supply, ["lang", "source"], {"lang": {"en": 2.0}}, F.lit(600), 1).collect()
    # by weight en gets half and the others a quarter each; de's missing 100 is shared 2 to 1
    assert {(r.lang, r.source): round(r.budget, 6) for r in got} == {
        ("en", "a"): 10, ("en", "b"): pytest.approx(1100 / 3 - 10), ("de", "a"): 50, (None, "a"): pytest.approx(550 / 3)}


def plain_budgets(rooms, weights, budget, depth=0):
    """Budgets of the leaves, by trying rates until the budget is used up."""
    if depth == len(next(iter(rooms))):
        return {path: min(budget, room) for path, room in rooms.items()}
    children = defaultdict(dict)
    for path, room in rooms.items():
        children[path[depth]][path] = room
    limits = {c: (sum(r.values()), weights[depth].get(c, 1.0)) for c, r in children.items()}
    low, high = 0.0, 1e9
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(r, w * rate) for r, w in limits.values()) < budget else (low, rate)
    return {k: v for c, (r, w) in limits.items()
            for k, v in plain_budgets(children[c], weights, min(r, w * high), depth + 1).items()}


def test_mixing_meets_the_budgets(spark):
    rng = random.Random(1)
    rows = [(i, "word, " * rng.randint(0, 60) + rng.choice(["", "中文", "\n"]), rng.choice(["en", "de", "de", None]),
             rng.choice("abbb")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, "en", "c")], DOC)
    levels, weights = {"lang": F.col("lang"), "source": F.col("source")}, {"lang": {"de": 5.0}, "source": {"a": 3.0}}
    library = Tokenizer.from_file(default_tokenizer())
    sizes = {i: max(1, len(library.encode(text, add_special_tokens=False))) for i, text, *_ in rows} | {600: 1}
    supply = Counter({("en", "c"): 1})
    for i, _, *leaf in rows:
        supply[tuple(leaf)] += sizes[i]
    budgets = plain_budgets({k: 2 * v for k, v in supply.items()}, list(weights.values()), 0.8 * sum(supply.values()))
    assert sum(budgets.values()) == pytest.approx(0.8 * sum(supply.values()))
    tokens = token_length(F.col("text"), default_tokenizer())
    chosen = mixing.mix_sources(docs, levels, weights, tokens).collect()
    taken, epochs = Counter(), defaultdict(list)
    for r in chosen:
        assert r.tokens == sizes[r.doc.doc_id]
        taken[r.doc.lang, r.doc.source] += r.tokens
        epochs[r.doc.doc_id].append(r.epoch)
    assert all(budgets[k] <= taken[k] + 1e-6 < budgets[k] + max(sizes.values()) for k in budgets)
    assert all(sorted(e) == list(range(len(e))) and len(e) <= 2 for e in epochs.values())
    assert Counter(chosen) == Counter(mixing.mix_sources(docs, levels, weights, tokens).collect())
    assert mixing.mix_sources(docs.limit(0), levels, weights, F.length("text")).collect() == []


def test_best_path_of_each_reply_tree(spark):
    # 1 - 2 - 4 - 5 and 1 - 3; 7 answers a missing message; 8 and 9 answer each other
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 1.0), ("t", 3, 1, 2.5), ("t", 4, 2, 1.0), ("t", 5, 4, None),
            ("u", 7, 99, 0.0), ("v", 8, 9, 1.0), ("v", 9, 8, 1.0)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, score double")
    best = {(r.tree, r.leaf, r.id, r.depth) for r in chat.reply_paths(messages).collect()}
    assert best == {("t", 3, 1, 1), ("t", 3, 3, 2), ("u", 7, 7, 1)}
    both = {(r.leaf, r.id, r.depth) for r in chat.reply_paths(messages, 2).where("tree = 't'").collect()}
    assert both == {(3, 1, 1), (3, 3, 2), (5, 1, 1), (5, 2, 2), (5, 4, 3), (5, 5, 4)}


def test_all_paths_of_deep_trees(spark):
    # every message answers one of the three before it; 90 and 91 answer each other, 92 answers 91
    parents = {i: i - 1 - i * 7 % min(3, i) if i else None for i in range(40)} | {90: 91, 91: 90, 92: 91}
    messages = spark.createDataFrame([("t", i, p, 1.0) for i, p in parents.items()],
                                     "tree string, id long, parent long, score double")
    want = set()
    for leaf in set(range(40)) - set(parents.values()):
        path = [leaf]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        want |= {(leaf, i, len(path) - k) for k, i in enumerate(path)}
    found = [(r.leaf, r.id, r.depth) for r in chat.reply_paths(messages, 100).collect()]
    assert len(found) == len(want) and set(found) == want


def test_formatted_conversations_read_back(spark):
    # made-up turns that imitate control strings or hold odd characters
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|x <\\\\</s> [\\INST] [\\/INST]", None, "", "<", "a<", "\\", "\n", "😀<<SYS>>", "<s"]
    rows = [(c, t, ["user", "assistant", None, "<|im_sep|>"][(c + t) % 4], texts[(3 * c + t) % len(texts)])
            for c in range(8) for t in range(c + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.best_conversations(chat.chain_of_turns(turns)).collect()
    assert len(done) == 8
    for r in done:
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.tree]
        assert chat.read_turns(r.formatted) == want
        assert [chat.unescape(r.formatted[s.start:s.end]) for s in r.loss_spans] == [
            text for role, text in want if role == "assistant"]
        assert r.formatted.count("<|") == 3 * len(want) and "</s>" not in r.formatted


@pytest.mark.parametrize("split", [50, 997, 1 << 26])
def test_archives_round_trip(spark, scratch, split):
    rng = random.Random(0)
    body = "".join(chr(rng.randint(32, 0x2fff)) for _ in range(3000))
    rows = [(5, "http://a/ü\r\nx", body), (3, None, body), (9, "u", body), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short")]
    rows += [(10 + i, "u", body[i:]) for i in range(30)]
    folder = f"file://{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    got = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, folder, split).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_length, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = page in (5, 9, 10)
        assert r.record_type == ("revisit" if again else "response")
        assert r.refers_to == ("<urn:page:3>" if again else None)
        assert r.payload == (None if again else payload)


def test_damaged_members_are_passed_over(spark, scratch):
    records = [gzip.compress(warc.warc_record(i, "u", b"x" * 500 + bytes([i]), "", None)) for i in range(6)]
    records[2] = records[2][:-30] + b"\0" * 30
    with open(f"{scratch}/a.warc.gz", "wb") as f:
        f.write(b"junk" + b"".join(records))
    got = warc.read_archives(spark, f"file://{scratch}", 100).collect()
    assert sorted(r.record_id for r in got) == [f"<urn:page:{i}>" for i in (0, 1, 3, 4, 5)]


def test_fingerprints_follow_edits():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    text = " ".join(words)
    swapped = " ".join(words[250:] + words[:250])
    reversed_pairs = " ".join(w for i in range(0, 500, 2) for w in (words[i + 1], words[i]))
    own = order_minhash.fingerprint(text)
    like = lambda other: order_minhash.likeness(own, order_minhash.fingerprint(other))
    assert like(text) == 1 and like("") == 0 and order_minhash.likeness(*[order_minhash.fingerprint(None)] * 2) == 1
    assert like(text.replace(words[9], "zzzzz")) > 0.9
    # moved halves keep nearly all k-mers, but pairs across the halves change order
    assert 0.3 < like(swapped) < 0.75 and like(reversed_pairs) < like(swapped)
    assert like(" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(500))) < 0.05
    for odd in ("a", "ab" * 5, "a" * 100_000, "\ud800", "中" * 9):
        assert len(order_minhash.fingerprint(odd)) == len(own)


def test_fingerprints_of_short_texts_hold_the_order():
    rng = random.Random(8)
    alike = []
    for _ in range(20):
        text = "".join(rng.choices("abcdefghij ", k=100))
        alike.append(order_minhash.likeness(*map(order_minhash.fingerprint, (text, text[50:] + text[:50]))))
    # 86 of 93 k-mers are shared, and half of their pairs keep their order
    assert 0.27 < sum(alike) / 20 < 0.47


def made_up_windows(n, seed):
    """Made-up sentences with made-up personal data and numbers that aren't any."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))
    def card():
        body = digits(15)
        return next(body + d for d in "0123456789" if personal_data.passes_luhn(body + d))
    def address():
        at, dot = rng.choice([("@", "."), *personal_data.SPELLINGS])
        return f"{word()}.{digits(2)}{at}{word()}{dot}example{dot}com"
    kinds = [address, lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
             card, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"]
    rows = []
    for _ in range(n):
        before, after, kind = word() + " " + word() + " ", " " + word() + " " + word(), rng.randrange(6)
        item = kinds[kind]() if kind < 4 else rng.choice([digits(2) + ".", "v" + digits(1) + "." + digits(1), digits(4)])
        rows.append(((before + item + after)[:personal_data.WINDOW],
                     [(len(before), len(before) + len(item), kind)] if kind < 4 else []))
    return rows


def test_tagger_learns_spans(spark):
    tagger = personal_data.train_tagger(made_up_windows(800, 1))
    held_out = made_up_windows(300, 2)
    found = personal_data.learned_spans([t for t, _ in held_out], tagger, [[] for _ in held_out])
    right = sum(len(set(f) & set(s)) for f, (_, s) in zip(found, held_out))
    assert right >= 0.9 * sum(len(s) for _, s in held_out)
    assert sum(map(len, found)) - right <= 0.03 * len(held_out)
    # the number without a plus sign is only found by the tagger; the filler is long
    text = "filler " * 3000 + "call (415) 555-0134 or mail a.b@c.example.org now"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string")
    rows = personal_data.find_personal_data(docs, tagger).collect()
    start = text.index("(")
    assert len(rows) == 4 and [r.n_email for r in rows] == [1, 0, 0, 1]
    assert f"phone:{start}:{start + 14}" in rows[0].spans.split(",") and rows[0].n_phone == 0
    assert personal_data.find_personal_data(docs.limit(0), tagger).collect() == []


def test_addresses_in_words_are_found_anywhere_in_a_long_text(spark):
    rng = random.Random(5)

    def filler(n):  # made-up words
        return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(n))

    def address(at="@", dot="."):
        return f"{filler(1)}.{rng.randint(1, 99)}{at}{filler(1)}{dot}example{dot}com"

    rows = [(i, f"{filler(rng.randint(1, 9))} {address()} {filler(9)}. {filler(9)}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = personal_data.train_tagger(personal_data.labelled_windows(docs))
    spelled = [address(*spelling) for spelling in personal_data.SPELLINGS * 20]
    long = " ".join(f"{filler(rng.randint(1, 90))} {s} {filler(3)}" for s in spelled)
    known = personal_data.pattern_spans(long)
    (found,) = personal_data.learned_spans([long], tagger, [known])
    right = {long[a:b] for a, b, kind in found if kind == 0} & set(spelled)
    assert len(right) >= 0.9 * len(spelled) and len(found) - len(right) <= 2


def test_reading_equals_decoding():
    rng = np.random.default_rng(3)
    for seed in range(5):
        tagger = personal_data.Tagger.fresh(6, seed)
        tagger.weights["moves"] += rng.standard_normal(tagger.weights["moves"].shape).astype(np.float32)
        tagger.weights["bias"][0] = seed  # from none to most windows all outside
        x = rng.integers(0, personal_data.CLASSES, (40, 30))
        assert (tagger.read(x) == tagger.decode(x)).all()


def test_patterns_equal_plain_regular_expressions():
    import re
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "b@c.d", "@", ".", "_", "+", "-", " ", "1", "25", "256", "(", "4111111111111111", "٣", "1.2.3.4"], k=14))
        want = [(*m.span(), k) for k, p in plain.items() for m in re.finditer(p, text) if k == 0 or personal_data.holds(k, m[0])]
        assert personal_data.pattern_spans(text) == sorted(want, key=lambda s: (s[0], s[2]))
