"""Byte-level BPE token ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

import base64
import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

# How this vocabulary's tokenizer cuts a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose ids are remembered per Python worker, some 200 MB.
REMEMBERED = 1_000_000


class _NotCut(Exception):
    """White space after a space: the text has to be encoded whole."""


class _Words(dict):
    """Ids of a word that follows a space, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.marks = {mark: encode(mark) for mark in ",."}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _NotCut
        if word[-1] in self.marks and word[-2:-1].isalpha():
            # A mark after a letter is a token of its own.
            return self[word[:-1]] + self.marks[word[-1]]
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids


class TokenEncoder:
    """Encode texts with the ranks file (``.tiktoken``) at ``path``.

    No token spans the border before a space that is followed by a visible
    character, so a text is cut there and its words are encoded apart.  The added
    tokens of the tokenizer file (``.json``) beside it, such as the end of a text,
    are single ids wherever they stand in a text.  ``whole`` lists the ids of ordinary
    text without remembering its words.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.whole = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words = _Words(self._whole)
        added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
        self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]

    def _whole(self, text: str) -> bytes:
        return array("I", self.whole(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers."""
        parts = self._cut(text)
        if len(parts) == 1:
            return self.ordinary(text)
        return b"".join(self._added[part] if i % 2 else self.ordinary(part) for i, part in enumerate(parts))

    def ordinary(self, text: str) -> bytes:
        """The ids, with the strings of added tokens as ordinary text."""
        first, *rest = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(self._words.__getitem__, rest))
        except _NotCut:
            return self._whole(text)


@lru_cache(maxsize=2)
def token_encoder(path: str) -> TokenEncoder:
    """The encoder of a ranks file, made once per Python worker."""
    return TokenEncoder(path)
