"""Token ids and counts of a byte-level BPE vocabulary stored as a tokenizer file.

The tokenizer library defines the result.  Two exact shortcuts make it fast:

- whole texts are encoded by a second engine built from the same merge order;
- a pre-token's number of pieces doesn't depend on its surroundings, so it can
  be counted once and reused.

Both rely on splitting a text into pre-tokens the way the library does.  Texts
with characters on whose class the engines may disagree or with the text of a
special token are split by the library itself; for their ids, and for those of
texts with very long white space, the library encodes them as they are.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Splits a text into pre-tokens: contractions, words, numbers, other signs, white space.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
             r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters outside long-settled Latin text and common punctuation, and the
# control characters that not every engine takes for white space.
UNSETTLED = r"[^\t-\r\x20-\x7e¡-ɏ‐-‧]"


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte value in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in byte order."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


# White space that the second engine can't take in, from its first character on.
LONG_BLANK = r"(?<!\s)\s{100000}"


class Vocabulary:
    """One tokenizer file, loaded once per Python process."""

    #: pre-tokens whose counts are remembered before the memory is emptied
    REMEMBERED = 500_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        special = {t["content"] for t in spec["added_tokens"]}
        self.unusual = regex.compile("|".join([UNSETTLED, *map(regex.escape, sorted(special))]))
        self.special = regex.compile("(" + ("|".join(map(regex.escape, sorted(special))) or "(?!)") + ")")
        self.long_blank = regex.compile(LONG_BLANK)
        self.split = regex.compile(PRE_TOKEN)
        stands_for = byte_characters()
        ranks = {bytes(stands_for[c] for c in piece): i
                 for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.engine = tiktoken.Encoding(path, pat_str=PRE_TOKEN, mergeable_ranks=ranks,
                                        special_tokens={})
        self.pieces: dict[str, int] = {}

    def ids(self, text: str) -> np.ndarray:
        """The token ids of a text as unsigned 32-bit numbers."""
        if self.unusual.search(text) or len(text) >= 100_000 and self.long_blank.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.engine.encode_ordinary(text), np.uint32)

    def pre_tokens(self, text: str) -> Counter[str]:
        """How often each pre-token occurs in a text; a special token is one, too."""
        if not self.unusual.search(text):
            return Counter(self.split.findall(text))
        between = self.special.split(text)
        found = Counter(between[1::2])
        for part in between[::2]:
            found.update(part[start:end] for _, (start, end)
                         in self.library.pre_tokenizer.pre_tokenize_str(part))
        return found

    def learn(self, pre_tokens: set[str]) -> None:
        """Count the pieces of the pre-tokens that aren't known yet, each once."""
        if len(self.pieces) > self.REMEMBERED:
            self.pieces.clear()
        new = [p for p in pre_tokens if p not in self.pieces]
        encoded = self.library.encode_batch_fast(new, add_special_tokens=False)
        self.pieces.update(zip(new, map(len, encoded)))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)
