"""The secret scanner against plain patterns and plain entropy; all secrets here
are made up for the tests."""

import random
import re
import string
from collections import Counter
from math import log2

import pytest

from tessera.llm import secrets

KEY = "9aK3xQ7vB2nM5zL8pR4tWc6Y"  # made up
ALLOWED = [re.compile(a) for a in secrets.ALLOWED]


def test_patterns_and_odd_rows(documents):
    rows = [(1, 'x PassWord = "abc123" y'), (2, "token: abc12 token:abcdef"), (3, "AKIA" + "A1" * 8 + " AKIASHORT"),
            (4, "é" + "0f" * 12 + "g" + "0f" * 11 + "0"), (5, None), (6, ""), (7, "api-key=abcdef apikey=='abcdef'"),
            (8, f"é key {KEY} end"), (8, f"é key {KEY} end"), (None, "toKen=" + KEY), (9, "ſecret=abcdef " * 3),
            (10, "word " * 100_000 + f"secret={KEY}")]
    got = Counter((r.doc_id, r.pattern_spans, r.spans) for r in secrets.find_secrets(documents(rows)).collect())
    want = {1: "assign:2:20", 2: "assign:13:25", 3: "access:0:20", 4: "hex:1:25", 5: "", 6: "", 7: "",
            None: "assign:0:30", 9: "", 10: "assign:500000:500031"}
    assert got == Counter([(i, s, s) for i, s in want.items()] + [(8, "", "random:6:30")] * 2)


def test_an_empty_table_gives_no_rows(documents):
    assert secrets.find_secrets(documents([])).collect() == []


def plain_bits(window):
    return -sum(n / len(window) * log2(n / len(window)) for n in Counter(window).values())


def test_running_entropy_equals_that_of_each_window():
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices(rng.choice([string.hexdigits[:16], "AB12", string.ascii_letters + "0123/"]), k=60))
        covered = set()
        for i in range(60 - secrets.WINDOW + 1):
            window = text[i:i + secrets.WINDOW]
            groups = {secrets.GROUP_OF[c] for c in window}
            if plain_bits(window) >= secrets.LEAST_BITS[sum(groups)]:
                covered |= set(range(i, i + secrets.WINDOW))
        assert {i for a, b in secrets.random_stretches(text) for i in range(a, b)} == covered


@pytest.mark.parametrize("alphabet", ["0123456789ABCDEF", string.ascii_letters + string.digits,
                                      string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits])
def test_random_keys_are_found(alphabet):
    rng = random.Random(9)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(1000)]
    assert sum(bool(secrets.random_spans(f"key {k}.", [], ALLOWED)) for k in keys) >= 980


@pytest.mark.parametrize("text", [
    "getElementByIdFromDocument2", "MAX_RETRIES_BEFORE_FAILURE_2024", "backup_2024-03-05_server12_final",
    "123e4567-e89b-12d3-A456-426614174000", f"https://example.org/{KEY}/page", f"sha256:{KEY}", "4929123412341234123412341234",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "src/Main/Java8/org/Queue7Factory/handlers.java", "Donaudampfschifffahrtsgesellschaft",
    "StreamReaderFactoryBuilderProvider3"])
def test_harmless_long_strings_are_left_alone(text):
    assert secrets.random_spans(text, [], ALLOWED) == []
    assert secrets.random_spans(f"see {text} and {KEY}", [], ALLOWED) == [(len(text) + 9, len(text) + 9 + len(KEY), 3)]
