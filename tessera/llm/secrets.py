"""Secrets in texts: fixed patterns, and strings that look random.

The patterns find assigned passwords and tokens, access key ids and long hex
strings.  Keys in any other form show in their letters: those of a random string
are spread far more evenly than those of words, names or numbers.  So a window
slides over every long unbroken string, and the Shannon entropy of its characters
is kept up to date by counting one character in and one out.  How much entropy
speaks of chance depends on the alphabet, so each class of characters has its own
least value.  Strings of known harmless forms are let go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{WINDOW},}}")

# Groups of characters in a window, and the least entropy in bits for each class of
# window: (groups it must have, groups it may have, bits).
DIGIT, LOWER_HEX, LOWER, UPPER_HEX, UPPER, SIGN = (1 << k for k in range(6))
CLASSES = (
    (DIGIT | LOWER_HEX, DIGIT | LOWER_HEX, 3.0),
    (DIGIT | UPPER_HEX, DIGIT | UPPER_HEX, 3.0),
    (DIGIT | LOWER, DIGIT | LOWER_HEX | LOWER, 3.7),
    (DIGIT | UPPER, DIGIT | UPPER_HEX | UPPER, 3.7),
    (DIGIT | LOWER | UPPER, DIGIT | LOWER_HEX | LOWER | UPPER_HEX | UPPER | SIGN, 3.85),
)
GROUP_OF = {c: group for group, characters in (
    (DIGIT, "0123456789"), (LOWER_HEX, "abcdef"), (LOWER, "ghijklmnopqrstuvwxyz"), (UPPER_HEX, "ABCDEF"),
    (UPPER, "GHIJKLMNOPQRSTUVWXYZ"), (SIGN, "+/_-")) for c in characters}
LEAST_BITS = [min((bits for must, may, bits in CLASSES if groups & must == must and groups | may == may),
                  default=float("inf")) for groups in range(64)]
# what one more of a character that is there c times adds to the sum of c * log2(c)
GROWTH = [(c + 1) * log2(c + 1) - (c * log2(c) if c else 0.0) for c in range(WINDOW + 1)]

# Strings that are random or long by design and give nothing away.
ALLOWED = (
    r"\b[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\b",  # UUIDs
    r"\bhttps?://[^\s?#]+",                                      # addresses up to their parameters
    r"\b(?:sha(?:1|256|384|512)|md5)[:=-][0-9A-Za-z+/=]+",       # checksums
    r"\bdata:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+",        # embedded files
    r"(?<![A-Za-z0-9_/-])/?(?:[A-Za-z0-9_-]++/)++[A-Za-z0-9_-]*+(?<=[a-z]{4})\.[a-z]{1,5}\b",  # file paths
    r"(?:[A-Z][a-z]{2,}){4,}",                                   # names joined from words
    r"(?i)(?<![a-z0-9+/_-])[a-z0-9+/_-]*(?:0123456789|abcdefghij|example)[a-z0-9+/_-]*",  # alphabets, placeholders
)

Span = tuple[int, int, int]  # start, end, number of the kind


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find."""
    return ([(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
            + [(*m.span(), 1) for m in ACCESS.finditer(text)] + [(*m.span(), 2) for m in HEX.finditer(text)])


def random_stretches(string: str) -> list[tuple[int, int]]:
    """Stretches of a string that windows of high entropy cover."""
    counts, groups = dict.fromkeys(string, 0), dict.fromkeys(GROUP_OF.values(), 0)
    stretches: list[tuple[int, int]] = []
    present, total = 0, 0.0
    for i, c in enumerate(string):
        total += GROWTH[counts[c]]
        counts[c] += 1
        group = GROUP_OF[c]
        groups[group] += 1
        present |= group
        start = i + 1 - WINDOW
        if start > 0:
            gone = string[start - 1]
            counts[gone] -= 1
            total -= GROWTH[counts[gone]]
            group = GROUP_OF[gone]
            groups[group] -= 1
            if not groups[group]:
                present ^= group
        if start >= 0 and log2(WINDOW) - total / WINDOW >= LEAST_BITS[present]:
            if stretches and start <= stretches[-1][1]:
                stretches[-1] = (stretches[-1][0], i + 1)
            else:
                stretches.append((start, i + 1))
    return stretches


def random_spans(text: str, known: Sequence[Span], allowed: Sequence[re.Pattern]) -> list[Span]:
    """Random-looking strings that neither a known span nor an allowed form touches."""
    found = [(m.start() + a, m.start() + b, 3) for m in CANDIDATE.finditer(text) for a, b in random_stretches(m[0])]
    if not found:
        return []
    taken = sorted([s[:2] for s in known] + [m.span() for pattern in allowed for m in pattern.finditer(text)])
    free, reach, at = [], 0, 0
    for span in found:
        while at < len(taken) and taken[at][0] < span[1]:
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= span[0]:
            free.append(span)
    return free


def written(spans: Sequence[Span]) -> str:
    """``kind:start:end``, by start and kind, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, n_random, pattern_spans, spans)`` per row.

    ``pattern_spans`` are those of the fixed patterns; ``spans`` also has the
    random-looking strings beside them, unless they lie in a match of ``allowed``.
    Positions are code points, ends exclusive.  Null and empty texts hold nothing.
    Repeated rows give a row each, a null doc_id stays null, and an empty table
    gives no rows.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [re.compile(a) for a in allowed]
        for batch in batches:
            known = [pattern_spans(t) for t in batch["text"]]
            added = [random_spans(t, k, patterns) for t, k in zip(batch["text"], known)]
            out = pd.DataFrame({"doc_id": batch["doc_id"]})
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(s[2] == k for s in a + b) for a, b in zip(known, added)]
            out["pattern_spans"] = list(map(written, known))
            out["spans"] = [written(a + b) for a, b in zip(known, added)]
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInPandas(find, f"doc_id long, {counts}, pattern_spans string, spans string"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.encode("pattern_spans", "UTF-8"), 256).alias("base_sha256"), "spans", "n_random")
