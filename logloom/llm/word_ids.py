"""Token ids of many texts at once, encoding each distinct word only once.

Byte-level vocabularies split a text before they look for tokens: words begin
with the white space in front of them, and punctuation stands apart. Cutting
a text there changes no token, so its ids are those of the pieces in a row.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logloom.llm.remembered import Remembered, as_list

#: Bytes of words and ids that one encoder remembers before it starts afresh.
REMEMBERED_BYTES = 100_000_000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: First bytes of characters that are surely visible: printable ASCII, and UTF-8 lead bytes
#: whose characters include no white space (C2, E1, E2 and E3 begin some of it).
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:0xF5] = True
_PLAIN = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_PUNCTUATION = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes begin a word, white space included, or the punctuation after one."""
    starts = np.zeros(len(data), dtype=bool)
    starts[:-1] = _WHITE[data[:-1]] & _VISIBLE[data[1:]]
    starts[1:] |= _PLAIN[data[:-1]] & _PUNCTUATION[data[1:]]
    return starts


def splits_words(tokenizer: Tokenizer) -> bool:
    """Whether the vocabulary splits texts in front of white space, whatever surrounds it."""
    definition = json.loads(tokenizer.to_str())
    split = definition["pre_tokenizer"] or {}
    return definition["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]


def learned(tokenizer: Tokenizer, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many token ids each piece of text has, and the ids in a row."""
    found = [one.ids for one in tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)]
    counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    return counts, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=counts.sum())


class WordEncoder:
    """Encodes texts word by word, with the ids that the tokenizer gives for the whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = splits_words(tokenizer)
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.words = Remembered(REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin, with the end; NULL is an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))
        _, offsets, data = texts.buffers()
        text_at = np.frombuffer(offsets, dtype=np.int64)[: len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[: text_at[-1]]
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.by_word:
            cut[:-1] = word_starts(data)
            # white space at the end of a text begins no word of the next one
            last = text_at[1:][text_at[1:] > text_at[:-1]] - 1
            cut[last] &= ~_WHITE[data[last]]
            for row in np.flatnonzero(self.has_special(texts)):
                cut[text_at[row] : text_at[row + 1]] = False
        cut[text_at] = True
        at = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        words = pieces.dictionary_encode()
        distinct = as_list(words.dictionary)
        numbers = self.words.numbers(distinct, lambda new: learned(self.tokenizer, [distinct[i] for i in new]))
        ids, begin = self.words.joined(numbers[words.indices.to_numpy()])
        return ids, begin[np.searchsorted(at, text_at)]

    def has_special(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold an added token; these are encoded whole."""
        found = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            found |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return found
