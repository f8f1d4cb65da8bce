"""Finding benchmark passages in documents by spaced-seed hashing.

A seed covers a stretch of words but ignores some fixed positions in it, so it
still matches where those words were replaced. Documents are hashed with every
seed at every word and met with the hashes of the benchmark. Each hit lines up
a document and an item; the words along that line are then compared, and
passages that agree but for some replaced words are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import packed

#: Positions that each seed compares. A passage with one word in five replaced is hit by some seed.
SEEDS = [(0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 6, 7), (0, 3, 4, 5, 8)]
#: Least share of equal words within a passage.
LIKENESS = 0.8
#: A passage counts when it has this share of an item's words, or this many words.
ITEM_SHARE = 0.5
ENOUGH_WORDS = 25
#: Bytes of benchmark text that tasks hold at a time; a larger benchmark is taken in blocks.
BLOCK_BYTES = 32_000_000


class Benchmark:
    """Word hashes of some items, and where each seed hash occurs in them."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, at: np.ndarray):
        self.ids, self.words, self.at = ids, words, at
        self.tables = []
        item = np.repeat(np.arange(len(ids)), np.diff(at))
        for seed in SEEDS:
            hashes = packed.windows(words, seed)
            own = np.flatnonzero(item[: len(hashes)] == item[seed[-1] :])
            order = own[np.argsort(hashes[own], kind="stable")]
            # most words of a document are ruled out by one look at a small table
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[hashes[order] >> np.uint64(42)] = True
            self.tables.append((seed, hashes[order], order, maybe))
        self.item = item

    def hits(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift): word i of the item meets word i + shift of the texts."""
        found = []
        for seed, hashes, places, maybe in self.tables:
            own = packed.windows(words, seed)
            where = np.flatnonzero(maybe[own >> np.uint64(42)])
            low = np.searchsorted(hashes, own[where], side="left")
            count = np.searchsorted(hashes, own[where], side="right") - low
            where, low, count = (x[count > 0] for x in (where, low, count))
            start = np.repeat(low - np.cumsum(count) + count, count)
            place = places[start + np.arange(count.sum())]
            where = np.repeat(where, count)
            text = np.searchsorted(at, where, side="right") - 1
            item = self.item[place]
            inside = where + seed[-1] < at[text + 1]
            found.append(np.stack([text, item, where - (place - self.at[item])], axis=1)[inside])
        return np.unique(np.concatenate(found), axis=0)

    def passage(self, words: np.ndarray, begin: int, end: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """The passage with most equal words along one line: their number, its first word in the text, and its length."""
        own = self.words[self.at[item] : self.at[item + 1]]
        first, last = max(0, begin - shift), min(len(own), end - shift)
        equal = own[first:last] == words[first + shift : last + shift]
        agreed = np.append(0, np.cumsum(equal))
        wanted = min(ENOUGH_WORDS, max(5, ITEM_SHARE * len(own)))
        if agreed[-1] < wanted:
            return None
        # a stretch has the wanted likeness when this sum is no lower at its end than at its start, but for rounding
        total = agreed - LIKENESS * np.arange(len(agreed))
        # for each end, the earliest such start has most equal words
        starts = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-6)
        counts = agreed - agreed[starts]
        stop = int(counts.argmax())
        count = int(counts[stop])
        if count < wanted:
            return None
        start = int(starts[stop]) + int(equal[starts[stop] : stop].argmax())
        return count, first + start + shift - begin, stop - start


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of benchmark items found in documents, one row for each document and item.

    Returns the document's id, the item's id, ``equal_words`` (how many words
    agree), ``first_word`` (where the passage begins in the document, from 0)
    and ``n_words`` (its length); the passage with most equal words, and of
    equals the first. Texts and items that are NULL, empty or shorter than a
    seed give no rows, nor do rows without an id. Repeated rows count once.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    schema = "id long, item long, equal_words int, first_word int, n_words int"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        parts = list(packed.words(rows["text"]))
        words = np.concatenate([p.hashes for p in parts]) if parts else np.zeros(0, dtype=np.uint64)
        lengths = np.concatenate([np.diff(p.at) for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        shared = spark.sparkContext.broadcast((rows["item"].to_numpy(), words, np.append(0, np.cumsum(lengths))))
        part = texts.mapInArrow(_search(shared), schema)
        found = part if found is None else found.unionAll(part)
    best = found.groupBy("id", "item").agg(F.max(F.struct("equal_words", (-F.col("first_word")).alias("before"), "n_words")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.equal_words", (-F.col("best.before")).alias("first_word"), "best.n_words")


def _search(shared):
    def search(batches):
        known = Benchmark(*shared.value)
        for batch in batches:
            for own in packed.words(batch.column(1)):
                out = []
                for text, item, shift in known.hits(own.hashes, own.at).tolist():
                    passage = known.passage(own.hashes, int(own.at[text]), int(own.at[text + 1]), item, shift)
                    if passage:
                        out.append((batch.column(0)[own.first_row + text].as_py(), int(known.ids[item]), *passage))
                if out:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item", "equal_words", "first_word", "n_words"])

    return search
