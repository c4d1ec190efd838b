"""Personal data in texts: fixed patterns and a learned tagger beside them.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual form.  A character-level bidirectional LSTM with CRF transitions
adds what is written differently, such as a phone number without its plus sign.
It is trained in numpy from labelled spans.

The tagger reads whole texts in overlapping windows.  A span that a window cuts off
is left to the next one; the windows' findings are then settled over the whole text,
the best supported first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]")

WINDOW = 64      # characters of a training example
READ = 1_024     # characters the tagger reads at once
OVERLAP = 64     # characters that two windows share; no longer span is found
BLOCK = 512      # windows that are read side by side
REACH = 24       # characters around a digit or at sign that examples cover at least
SAMPLE = 2_000   # labelled windows that the tagger is trained on at most, and as many plain ones

# addresses in words, such as "jane (at) example dot org", and how to write them
SPELLED = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]+(?:(?: dot | ?\(dot\) ?|\.)[A-Za-z0-9-]+)+")
SPELLINGS = ((" (at) ", " dot "), (" at ", " dot "), ("[at]", "."), (" (at) ", "."), ("(at)", "(dot)"))

Span = tuple[int, int, int]  # start, end, number of the kind


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def holds(kind: int, text: str) -> bool:
    """Whether the digits of a span fit its kind."""
    if kind == 0:
        return "@" in text[1:-1] or bool(SPELLED.fullmatch(text))
    if kind == 1:
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[Span]:
    """Addresses by their at signs: the characters of a local part before one, a
    domain behind it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free, 0
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind."""
    if not ANCHOR.search(text):
        return []
    found = list(emails(text))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if holds(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


# --- the tagger -------------------------------------------------------------

SIGNS = " .,;:-_+%@()/\\\"'=<>[]#*&|!?\n\t"
TAGS = 1 + 2 * len(KINDS)  # outside; beginning and inside of each kind


def character_classes(text: str) -> np.ndarray:
    """Class of each character: 0 padding, then digits, lower case, upper case,
    other characters, and each of ``SIGNS``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CLASS_OF[np.minimum(codes, 128)]


CLASS_OF = np.full(129, 4, np.int64)
CLASS_OF[48:58], CLASS_OF[97:123], CLASS_OF[65:91] = 1, 2, 3
CLASS_OF[[ord(c) for c in SIGNS]] = np.arange(5, 5 + len(SIGNS))
CLASSES = 5 + len(SIGNS)


def tags_of(length: int, spans: Sequence[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for start, end, kind in spans:
        tags[start:end], tags[start] = 2 * kind + 2, 2 * kind + 1
    return tags


def spans_of(tags: Sequence[int]) -> list[Span]:
    """Spans of a tag sequence: a beginning and the insides of its kind after it."""
    spans, i = [], 0
    while i < len(tags):
        if tags[i] % 2:
            end = i + 1
            while end < len(tags) and tags[end] == tags[i] + 1:
                end += 1
            spans.append((i, end, (tags[i] - 1) // 2))
            i = end
        else:
            i += 1
    return spans


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Bidirectional LSTM over character classes, a linear layer and a CRF.

    The two directions are kept side by side on the first axis of ``inputs``
    (one row of gate inputs per class), ``recurrent`` and ``bias``.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, hidden: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)
        inputs = normal(2, CLASSES, 4 * hidden)
        inputs[..., hidden:2 * hidden] += 1  # start by remembering
        return cls({"inputs": inputs, "recurrent": normal(2, hidden, 4 * hidden),
                    "output": normal(2 * hidden, TAGS), "bias": np.zeros(TAGS, np.float32),
                    "moves": np.zeros((TAGS, TAGS), np.float32)})

    def run(self, x: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hidden states (time, batch, 2 * hidden) and tag scores for classes
        ``x`` (time, batch).  ``keep`` collects what training needs."""
        w, (steps, batch) = self.weights, x.shape
        n = w["recurrent"].shape[1]
        given = np.stack([w["inputs"][0][x], w["inputs"][1][x[::-1]]], axis=1)
        h = c = np.zeros((2, batch, n), np.float32)
        states = np.empty((steps, batch, 2 * n), np.float32)
        for t in range(steps):
            gates = given[t] + h @ w["recurrent"]
            i, f, o = np.split(sigmoid(gates[..., :3 * n]), 3, axis=2)
            g = np.tanh(gates[..., 3 * n:])
            before, c = (h, c), f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t, :, :n], states[steps - 1 - t, :, n:] = h[0], h[1]
            if keep is not None:
                keep.append((i, f, o, g, squashed, *before))
        return states, states @ w["output"] + w["bias"]

    def gradients(self, x: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags ``gold``."""
        w, (steps, batch) = self.weights, x.shape
        n, kept = w["recurrent"].shape[1], []
        states, scores = self.run(x, kept)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = scores[t] + logsumexp(forward[t - 1][:, :, None] + w["moves"], 1)
        for t in range(steps - 2, -1, -1):
            backward[t] = logsumexp(w["moves"] + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = logsumexp(forward[-1], 1)
        d_scores = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + w["moves"] + (scores[1:] + backward[1:])[:, :, None, :]
                       - total[:, None, None])
        d_moves = pairs.sum((0, 1))
        np.subtract.at(d_moves, (gold[:-1], gold[1:]), 1)
        d_scores[np.arange(steps)[:, None], np.arange(batch), gold] -= 1
        d_states = d_scores @ w["output"].T
        d_gates = np.empty((steps, 2, batch, 4 * n), np.float32)
        dh = dc = np.zeros((2, batch, n), np.float32)
        for t in range(steps - 1, -1, -1):
            i, f, o, g, squashed, _, c_before = kept[t]
            dh = dh + np.stack([d_states[t, :, :n], d_states[steps - 1 - t, :, n:]])
            dc = dc + dh * o * (1 - squashed**2)
            d_gates[t] = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f),
                                         dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=2)
            dh, dc = d_gates[t] @ w["recurrent"].transpose(0, 2, 1), dc * f
        seen = np.eye(CLASSES, dtype=np.float32)[np.stack([x, x[::-1]], axis=1)]
        h_before = np.stack([step[5] for step in kept])
        grads = {"moves": d_moves, "bias": d_scores.sum((0, 1)),
                 "output": np.tensordot(states, d_scores, ((0, 1), (0, 1))),
                 "inputs": np.stack([np.tensordot(seen[:, d], d_gates[:, d], ((0, 1), (0, 1))) for d in (0, 1)]),
                 "recurrent": np.stack([np.tensordot(h_before[:, d], d_gates[:, d], ((0, 1), (0, 1))) for d in (0, 1)])}
        return {k: v / batch for k, v in grads.items()}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The tag scores of ``run`` (time, tags, batch), for reading long texts: gates lie
        one behind the other in memory, and each step has a single call of tanh."""
        w, (steps, batch) = self.weights, x.shape
        n = w["recurrent"].shape[1]
        half = np.repeat(np.array([0.5, 1], np.float32), [3 * n, n])  # sigmoid(x) is (1 + tanh(x / 2)) / 2
        table = w["inputs"] * half
        recurrent = np.ascontiguousarray((w["recurrent"] * half).transpose(0, 2, 1)) * np.float32(0.5)
        output = np.ascontiguousarray(w["output"].T) * np.float32(0.5)
        columns = np.ascontiguousarray(table.transpose(0, 2, 1))
        scores = np.zeros((steps, TAGS, batch), np.float32) + w["bias"][:, None]
        h, c = np.zeros((2, n, batch), np.float32), np.zeros((2, n, batch), np.float32)
        gates = np.empty((2, 4 * n, batch), np.float32)
        given = np.empty_like(gates)
        for t in range(steps):
            # classes are within bounds; "clip" spares numpy a buffer
            np.take(columns[0], x[t], axis=1, out=given[0], mode="clip")
            np.take(columns[1], x[steps - 1 - t], axis=1, out=given[1], mode="clip")
            np.matmul(recurrent, h, out=gates)
            gates += given
            np.tanh(gates, out=gates)
            gates[:, :3 * n] += 1
            i, f, o, g = (gates[:, k * n:(k + 1) * n] for k in range(4))
            c *= f
            i *= g
            c += i
            c *= 0.5
            np.tanh(c, out=h)
            h *= o  # twice the hidden state, as the weights above expect
            scores[t] += output[:, :n] @ h[0]
            scores[steps - 1 - t] += output[:, n:] @ h[1]
        return scores

    def read(self, x: np.ndarray) -> np.ndarray:
        """``decode``, but windows in which no tag can win over "outside" are not searched.

        For that, all tags are taken as one with the best of their scores and moves.
        Where no stretch of it gains anything, no path through the tags does.
        """
        scores, moves = self.scores(x), self.weights["moves"]
        enter, stay, leave = (float(m.max() - moves[0, 0]) for m in (moves[0, 1:], moves[1:, 1:], moves[1:, 0]))
        lead = scores[:, 1:].max(1) - scores[:, 0]
        gain = lead[0]
        wins = gain + leave > 0
        for step in lead[1:]:
            gain = step + np.maximum(gain + stay, enter)
            wins |= gain + leave > 0
        open_ones = np.flatnonzero(wins | (gain > 0))
        tags = np.zeros(x.shape[::-1], np.int64)
        if len(open_ones):
            tags[open_ones] = self.best_tags(scores[:, :, open_ones].transpose(0, 2, 1))
        return tags

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequences (batch, time) by Viterbi."""
        return self.best_tags(self.run(x)[1])

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Best tag sequences (batch, time) for scores (time, batch, tags)."""
        best, back = scores[0], []
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.weights["moves"]
            back.append(options.argmax(1))
            best = options.max(1) + scores[t]
        tags = [best.argmax(1)]
        for pointers in reversed(back):
            tags.append(pointers[np.arange(len(tags[-1])), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def train_tagger(examples: Sequence[tuple[str, Sequence[Span]]], hidden: int = 12,
                 steps: int = 400, batch: int = 32, joined: int = 3, rate: float = 0.02, seed: int = 11) -> Tagger:
    """Fit a tagger to (text of at most ``WINDOW`` characters, its spans)."""
    x = np.zeros((WINDOW, len(examples)), np.int64)
    gold = np.zeros_like(x)
    for k, (text, spans) in enumerate(examples):
        x[:len(text), k], gold[:len(text), k] = character_classes(text), tags_of(len(text), spans)
    tagger, rng = Tagger.fresh(hidden, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        # examples follow each other, as spans do in a text that is read
        chosen = rng.integers(0, len(examples), (batch, joined))
        rows, tags = (m.T[chosen].reshape(batch, -1).T for m in (x, gold))
        for k, g in tagger.gradients(rows, tags).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            tagger.weights[k] -= (rate * min(1.0, 2 - 2 * step / steps) * (mean[k] / (1 - 0.9**step))
                                  / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger


def windows(text: str) -> list[tuple[int, int]]:
    """Overlapping windows over a whole text."""
    step = READ - OVERLAP
    return [(at, min(at + READ, len(text))) for at in range(0, max(1, len(text) - OVERLAP), step)] if text else []


def telling_windows(text: str) -> list[tuple[int, int]]:
    """Windows for training: those around digits and at signs."""
    stretches: list[list[int]] = []
    for m in ANCHOR.finditer(text):
        start, end = max(0, m.start() - REACH), min(len(text), m.end() + REACH)
        if stretches and start <= stretches[-1][1]:
            stretches[-1][1] = end
        else:
            stretches.append([start, end])
    return [(at, min(at + WINDOW, end)) for start, end in stretches
            for at in range(start, max(start + 1, end - WINDOW // 2), WINDOW // 2)]


def learned_spans(texts: Sequence[str], tagger: Tagger, known: Sequence[list[Span]]) -> list[list[Span]]:
    """What the tagger adds to the ``known`` spans of each text."""
    cuts = [(k, a, b) for k, text in enumerate(texts) for a, b in windows(text)]
    votes: list[Counter] = [Counter() for _ in texts]
    cuts.sort(key=lambda cut: cut[2] - cut[1])  # windows of like length together
    for at in range(0, len(cuts), BLOCK):
        block = cuts[at:at + BLOCK]
        x = np.zeros((block[-1][2] - block[-1][1], len(block)), np.int64)
        for j, (k, a, b) in enumerate(block):
            x[:b - a, j] = character_classes(texts[k][a:b])
        for (k, a, b), tags in zip(block, tagger.read(x)):
            if not tags.any():
                continue
            for start, end, kind in spans_of(tags[:b - a].tolist()):
                cut_off = start == 0 and a > 0 or end == b - a and b < len(texts[k])
                if not cut_off and holds(kind, texts[k][a + start:a + end]):
                    votes[k][(a + start, a + end, kind)] += 1
    added = []
    for spans, found in zip(known, votes):
        taken, new = list(spans), []
        for span in sorted(found, key=lambda s: (-found[s], s[0] - s[1], s)):
            if all(span[1] <= a or b <= span[0] for a, b, _ in taken):
                taken.append(span)
                new.append(span)
        added.append(new)
    return added


def rewritten(part: str, spans: Sequence[Span], span: Span, new: str) -> tuple[str, list[Span]]:
    """An example in which one span is written differently, cut to ``WINDOW`` characters
    around it."""
    start, end, kind = span
    longer = len(new) - (end - start)
    moved = [(a + longer * (a >= end), b + longer * (a >= end), k) for a, b, k in spans if b <= start or a >= end]
    text, cut = part[:start] + new + part[end:], max(0, start + len(new) - WINDOW)
    clipped = ((max(a - cut, 0), min(b - cut, WINDOW), k) for a, b, k in [*moved, (start, start + len(new), kind)])
    return text[cut:cut + WINDOW], [s for s in clipped if s[0] < s[1]]


def labelled_windows(docs: DataFrame, sample: int = SAMPLE) -> list[tuple[str, list[Span]]]:
    """At most ``sample`` windows around digits and at signs, with the spans that the
    patterns find in them, and as many beginnings of texts.  A phone number is also
    shown without its plus sign, an e-mail address also in words."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"part": [t[a:b] for t in batch["text"] for a, b in telling_windows(t)]}, dtype=object)

    texts = docs.select(F.col("text").cast("string").alias("text"))
    telling = texts.where(F.col("text").rlike("[0-9@]")).mapInPandas(cut, "part string")
    plain = texts.select(F.substring("text", 1, WINDOW).alias("part")).where("part <> ''")
    examples = []
    for parts in (telling, plain):
        for (part,) in parts.distinct().orderBy(F.xxhash64("part"), "part").limit(sample).collect():
            spans = pattern_spans(part)
            examples.append((part, spans))
            for span in spans:
                written_out = part[span[0]:span[1]]
                if span[2] == 3:
                    examples.append(rewritten(part, spans, span, written_out[1:]))
                elif span[2] == 0:
                    at, dot = SPELLINGS[len(examples) % len(SPELLINGS)]
                    name, _, domain = written_out.partition("@")
                    examples.append(rewritten(part, spans, span, name + at + domain.replace(".", dot)))
    return examples


def written(spans: Sequence[Span]) -> str:
    """``kind:start:end``, by start and kind, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2], s[1])))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, pattern_spans, spans)`` per row.

    The counts and ``pattern_spans`` are those of the fixed patterns; ``spans``
    also has what the tagger adds, never overlapping them.  Positions are code
    points, ends exclusive.  Null and empty texts hold nothing.  Repeated rows
    give a row each; an empty table gives none.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            known = [pattern_spans(t) for t in texts]
            added = learned_spans(texts, tagger, known) if tagger else [[] for _ in texts]
            out = pd.DataFrame({"doc_id": batch["doc_id"]})
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(s[2] == k for s in spans) for spans in known]
            out["pattern_spans"] = list(map(written, known))
            out["spans"] = [written(a + b) for a, b in zip(known, added)]
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInPandas(find, f"doc_id long, {counts}, pattern_spans string, spans string"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, with a tagger trained on a sample of them."""
    docs = read_table(spark, tables_dir, "documents")
    examples = labelled_windows(docs)
    found = find_personal_data(docs, train_tagger(examples) if examples else None)
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS],
                        F.sha2(F.encode("pattern_spans", "UTF-8"), 256).alias("base_sha256"), "spans")
