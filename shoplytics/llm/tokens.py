"""Whole-text tokenization that encodes each distinct word once per worker.

Texts are cut where a tokenizer with a word-wise split never joins characters:
before white space and after a run of letters.  Concatenating the ids of the
pieces then equals encoding the whole text, and pieces repeat often enough that
most are found in a bounded memo.  A text that spells out one of the tokenizer's added
tokens, such as ``<|endoftext|>``, is encoded whole, as the token is one piece.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np

MEMO_PIECES = 1_000_000   # pieces remembered per worker before the memo is emptied
LATIN_PIECE = re.compile(r"[ \n]?[^\W\d_]+|[ \n]*(?:[^ \n\w]|[\d_])+[^\W\d_]*|[ \n]+[^\W\d_]+|[ \n]+")
SPACED_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
NOT_LATIN = re.compile(r"[^\n -~À-ÖØ-öø-ɏ]")
ODD_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f]")
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+$")


class Letters(dict):
    """How the tokenizer spells each character for its model, asked once per character."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        letter = self.normalizer.normalize_str(chr(code)) if self.normalizer else chr(code)
        self[code] = "".join(part for part, _ in self.splitter.pre_tokenize_str(letter))
        return self[code]


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)
        self.memo: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a short piece; a plain word goes straight to the model, which a full encoding costs twice."""
        if not WORD.match(piece):
            return self._ids(piece)
        ids = array("I", [token.id for token in self.model.tokenize(piece.translate(self.letters))])
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._ids(text)
        if not NOT_LATIN.search(text):
            pieces = LATIN_PIECE.findall(text)
        elif not ODD_SPACE.search(text):
            pieces = SPACED_PIECE.findall(text)
        else:
            return self._ids(text)
        memo = self.memo
        try:
            return b"".join(map(memo.__getitem__, pieces))
        except KeyError:
            if len(memo) > MEMO_PIECES:
                memo.clear()
            for piece in pieces:
                if piece not in memo:
                    memo[piece] = self._piece(piece)
            return b"".join(map(memo.__getitem__, pieces))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
