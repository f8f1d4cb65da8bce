"""Encoding texts with a BPE tokenizer, reusing the tokens of repeated chunks.

Texts are cut into chunks where a rolling hash of the bytes before a space says
so. The same passage is therefore cut alike wherever it stands, and a task
encodes each of its chunks once. A new chunk is put together from its words,
which mostly are known as well. Where two pieces meet, the tokenizer could
have merged across the cut. Every new kind of join is encoded in one piece;
where that differs, such pieces are never parted, so the tokens agree.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from logloom.llm.remembered import Remembered, as_list
from logloom.llm.word_ids import learned

#: A space ends a chunk when the hash of the bytes before it is a multiple of this.
CUT_EVERY = 32
#: Bytes of words and of chunks, ids included, that one Python worker remembers.
WORD_BYTES, CHUNK_BYTES = 60_000_000, 10_000_000

_SPACE = 32
_BETWEEN = pa.scalar(" ", pa.large_string())
_POWERS = np.multiply.accumulate(np.full(8, 1_000_003, dtype=np.uint32))


def single_spaces(data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Positions of spaces between two visible characters of one text, in the UTF-8 bytes of several."""
    at = np.flatnonzero(data[1:-1] == _SPACE) + 1
    at = at[(data[at - 1] > _SPACE) & (data[at + 1] > _SPACE)]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[text_at] = True
    return at[~edge[at] & ~edge[at + 1]]


def ends_chunk(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of these spaces end a chunk, by a hash of the six bytes before each."""
    rolling = sum(data[np.maximum(at - k, 0)].astype(np.uint32) * _POWERS[k] for k in range(1, 7))
    return (rolling >> np.uint32(7)) % CUT_EVERY == 0


def _merged(*places: np.ndarray) -> np.ndarray:
    """Some lists of places in one, in order and each place once."""
    marked = np.zeros(max(int(at.max(initial=0)) for at in places) + 1, dtype=bool)
    for at in places:
        marked[at] = True
    return np.flatnonzero(marked)


def _pieces(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """The bytes between each two neighbouring cuts."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])


class ChunkEncoder:
    """Encodes texts chunk by chunk; gives the same tokens as encoding them whole."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.chunks = Remembered(WORD_BYTES), Remembered(CHUNK_BYTES)
        # by the bytes around a space: 0 not seen yet, 1 can be cut, 2 cannot
        self.joins = np.zeros(1 << 16, dtype=np.int8)
        # where the vocabulary ignores case, so may the memory; added tokens keep theirs, and so do
        # letters under combining marks, as some compose with a mark in one case only
        ignores_case = self.ids(b"Word WORD") == self.ids(b"word word")
        first = {re.escape(token.content[:1]) for token in tokenizer.get_added_tokens_decoder().values()}
        self.keeps_case = "|".join([*sorted(first), r"[A-Z][^\x20-\x7E]*\p{M}"]) if ignores_case else ""
        size = max(tokenizer.get_vocab(with_added_tokens=True).values(), default=0) + 1
        self.decimals = pa.array(map(str, range(size)), pa.large_string())
        self.tokens = pa.array([tokenizer.id_to_token(i) or "" for i in range(size)], pa.large_string())

    def ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def clean_joins(self, data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
        """The single spaces at which texts can be cut without changing a token."""
        at = single_spaces(data, text_at)
        # the bytes around a space tell its kind: what ends before it, and what begins after it
        kinds = data[at - 1].astype(np.int64) * 256 + data[at + 1]
        new = np.flatnonzero(self.joins[kinds] == 0)
        if len(new):
            cuts = _merged(text_at, at)
            for kind, first in zip(*np.unique(kinds[new], return_index=True)):
                middle = at[new[first]]
                place = np.searchsorted(cuts, middle)
                left, right = data[cuts[place - 1] : middle].tobytes(), data[middle : cuts[place + 1]].tobytes()
                self.joins[kind] = 1 if self.ids(left + right) == self.ids(left) + self.ids(right) else 2
        return at[self.joins[kinds] == 1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin, with the end."""
        # taking all rows gives the slice buffers of its own, which ascii_lower needs
        texts = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))
        marked = pc.match_substring_regex(texts, self.keeps_case)
        texts = pc.if_else(marked, texts, pc.ascii_lower(texts))
        _, offsets, data = texts.buffers()
        text_at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[text_at[0] : text_at[-1]]
        text_at = text_at - text_at[0]
        at = self.clean_joins(data, text_at)
        chunk_at = _merged(text_at, at[ends_chunk(data, at)])
        chunks = _pieces(data, chunk_at).dictionary_encode()
        which = chunks.indices.to_numpy()
        first = np.empty(len(chunks.dictionary), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]

        def from_words(new: list[int]) -> tuple[np.ndarray, np.ndarray]:
            return self.from_words(data, _merged(text_at, at), chunk_at[first[new]], chunk_at[first[new] + 1])

        numbers = self.chunks.numbers(as_list(chunks.dictionary), from_words)
        ids, begin = self.chunks.joined(numbers[which])
        return ids, begin[np.searchsorted(chunk_at, text_at)]

    def from_words(self, data: np.ndarray, cuts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each new chunk has, and the ids in a row, put together from those of the words."""
        low, high = np.searchsorted(cuts, begin), np.searchsorted(cuts, end)
        at = np.concatenate([[0], np.cumsum(high - low)])
        inside = np.arange(at[-1]) + np.repeat(low - at[:-1], high - low)
        words = _pieces(data, cuts).take(pa.array(inside)).dictionary_encode()
        distinct = as_list(words.dictionary)
        numbers = self.words.numbers(distinct, lambda new: learned(self.tokenizer, [distinct[i] for i in new]))
        ids, word_at = self.words.joined(numbers[words.indices.to_numpy()])
        return np.diff(word_at[at]), ids

    def written(self, ids: np.ndarray, at: np.ndarray, words: pa.Array) -> pa.Array:
        """For each text the entries of ``words`` for its ids, joined by single spaces."""
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(at), words.take(pa.array(ids))), _BETWEEN)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    """One encoder for all tasks that a Python worker runs, so that it keeps what it has learned."""
    return ChunkEncoder(Tokenizer.from_str(definition))


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Add the tokens of every text: ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if wanted, ``token_ids``.

    The digests are of the decimal ids joined by single spaces, and of the
    text that decoding them gives. NULL counts as an empty text, which has no
    tokens. All rows and columns of ``docs`` are kept; columns with the names
    of the added ones are replaced. The tokenizer's decoder must join tokens
    with single spaces, as word-level vocabularies without a decoder do.
    """
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} | ({"token_ids": ArrayType(IntegerType())} if keep_ids else {})
    docs = docs.drop(*added)
    place = docs.columns.index(text_col)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, some MB

    def sha(texts):
        return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string())

    def run(batches):
        # Spark already runs one task a core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(definition.value)
        for batch in batches:
            for begin, end in _slices(batch.column(place)):
                rows = batch.slice(begin, end - begin)
                ids, at = encoder.encode(rows.column(place))
                columns = [pa.array(np.diff(at)), *(sha(encoder.written(ids, at, words)) for words in (encoder.decimals, encoder.tokens))]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*batch.schema.names, *added])

    schema = StructType(list(docs.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)


def _slices(column: pa.Array, most: int = 1 << 20):
    """Row ranges of about ``most`` bytes of text each."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
        yield begin, end
        begin = end
