"""Token ids of texts, from a public tokenizer file of the ``tokenizers`` library.

The tokenizer is one that never joins characters across white space, so a
text's ids are those of its words in a row.  Frequent words are encoded once
per worker and remembered up to a fixed number.
"""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized, normalize

from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
# Words remembered per worker; past it a new memory starts, which takes over words of the last one as they occur: 100 MB in all.
WORD_LIMIT = 300_000
_MARKS = string.punctuation.encode()
# Byte-level vocabularies write a byte as the character of its number if that is printable; the others follow from 256 on.
_BYTE_LEVEL = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text()


class TextEncoder(dict):
    """Ids of UTF-8 texts as little-endian unsigned 32-bit integers; maps each known word to its ids."""

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self._older: dict[bytes, bytes] = {}
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already fill the cores
        self._tokenizer = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_LIMIT:
            self._older = dict(self)
            self.clear()
        if (known := self._older.pop(word, None)) is not None:
            self[word] = known
            return known
        text, head = word.decode(errors="replace"), word.rstrip(_MARKS)
        # Marks never join a letter or digit before them, but may join an accent that the tokenizer splits from its letter.
        if len(head) < len(word) and normalize("NFC", head.decode(errors="replace")).lower().isalnum():
            ids = self[head] + self[word[len(head):]]
        elif text.isalpha() and text == text.lower() and is_normalized("NFC", text):  # nothing to normalize or to split
            ids = self._pack([t.id for t in self._tokenizer.model.tokenize(word.decode("latin-1").translate(_BYTE_LEVEL))])
        else:
            ids = self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab(with_added_tokens=True).values())

    def encode(self, text: bytes | None) -> bytes:
        text = text or b""
        # Lower case first makes more words alike; names of special tokens must stay as written.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The worker's encoder, kept from task to task."""
    return TextEncoder(tokenizer)
