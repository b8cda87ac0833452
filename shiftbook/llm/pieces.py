"""Byte-level BPE over pieces of text: split at spaces, encode each distinct piece once per worker.

The tokenizer first cuts a text into pre-tokens by a pattern, then merges
bytes inside each pre-token. A cut always falls before a space that is
followed by a non-space, and the pre-tokens of ``" word,"`` do not depend on
what surrounds it. So a text can be cut at its single spaces with
``str.split``, and a piece's tokens can be kept in a bounded cache. Only a
space between white space and more white space (or the end of the text) joins
a longer run; texts that hold such a run are cut by the pattern itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import regex

# The pre-token pattern of the byte-level BPE family.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Where cutting at every space would split one run of white space. Python's \s also holds
# U+001C to U+001F, which the pattern above takes for other characters; such texts take the slow way.
INNER_RUN = re.compile(r"\s (?!\S)|[\x1c-\x1f]")
# White space other than spaces and line feeds.
RARE_SPACE = re.compile(r"[^\S \n]")
# Most pieces are a plain word in Latin letters, with or without punctuation after it: one pre-token each.
PLAIN_WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([,.;:!?]*)")


def pre_tokens_of(piece: str) -> list[str]:
    """The pre-tokens of a piece of text."""
    plain = PLAIN_WORD.fullmatch(piece)
    if plain is None:
        return PRE_TOKEN.findall(piece)
    word, after = plain.groups()
    return [word, after] if after else [word]


def has_inner_run(text: str) -> bool:
    """Whether cutting the text at every space would split a run of white space."""
    # Where spaces and line feeds are the only white space, three plain searches can rule it out.
    if "  " not in text and " \n" not in text and not text.endswith(" ") and not RARE_SPACE.search(text):
        return False
    return INNER_RUN.search(text) is not None


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1 as is, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def library_ids(tokenizer: str) -> Callable[[str], list[int]]:
    """The tokenizers library's ids of one pre-token.

    Asks the library's model itself: encoding through its whole pipeline
    would look for special strings and pre-tokens again, at twice the time.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer).model
    letters = {byte: letter for letter, byte in byte_letters().items()}
    return lambda pre_token: [t.id for t in model.tokenize(pre_token.encode("utf-8").decode("latin-1").translate(letters))]


class PieceCache(dict):
    """Values of pieces by text, computed on a miss; at most 2 x ``limit`` are held.

    When full, the present generation becomes the old one, from which pieces
    still in use are taken back, so frequent pieces stay and memory is bounded.
    Pieces longer than ``longest`` characters are never kept.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 250_000, longest: int = 200):
        super().__init__()
        self.compute, self.limit, self.longest, self.old = compute, limit, longest, {}

    def __missing__(self, piece: str):
        value = self.old.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[piece] = value
        return value


class Splitter:
    """Cuts texts into special tokens and pieces, and looks the pieces up in a cache.

    ``compute`` gives the value of a piece of text, which is the sum (``+``)
    of its pre-tokens' values; ``special`` maps special strings, which the
    tokenizer finds in a text before anything else, to their values.
    """

    def __init__(self, compute: Callable[[str], object], special: dict[str, object], limit: int = 250_000):
        self.compute = compute
        self.spaced = PieceCache(self._after_space, limit)
        self.plain = PieceCache(compute, limit // 5)
        self.special = special
        names = sorted(special, key=len, reverse=True)
        self.find_special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _after_space(self, piece: str):
        """The value of ``" " + piece``; words on two lines are looked up one by one, as they often are known."""
        line, line_feed, rest = piece.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return self.spaced[line] + self.plain[line_feed] + self.plain[rest]
        return self.compute(" " + piece)

    def values(self, text: str) -> list:
        """The values of the text's pieces in order; concatenated (or added up), they are the text's."""
        if self.find_special is None or not self.find_special.search(text):
            return self._plain_text(text)
        found: list = []
        for part in self.find_special.split(text):
            found += [self.special[part]] if part in self.special else self._plain_text(part)
        return found

    def _plain_text(self, text: str) -> list:
        if has_inner_run(text):
            return [self.plain[piece] for piece in PRE_TOKEN.findall(text)]
        first, *rest = text.split(" ")
        found = [self.plain[first]] if first else []
        found += map(self.spaced.__getitem__, rest)
        return found


def tokenizer_json(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; ``path`` defaults to ``name`` in the folder that TOKENIZER_DIR names.

    Read where the query is planned and carried to the workers with the
    function, so workers need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def special_ids(tokenizer: str) -> dict[str, int]:
    """Strings that the tokenizer takes out of a text before pre-tokenizing, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer).get("added_tokens", [])}
