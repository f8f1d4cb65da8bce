"""Language identification by compression.

A text in some language compresses best when the compressor already knows
text of that language. For every language, a bounded sample of labelled texts
becomes a raw-content dictionary for Zstandard. A text is compressed with each
dictionary; the smallest result names the language, and the margin to the
next one says how sure that is. Labelled texts also tell which margin to ask
for: classified without the dictionary of their own language, they show how
texts in unknown languages behave.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.llm.components import saved

#: Bytes of text in one language's dictionary.
DICTIONARY_BYTES = 110_000
#: Labelled texts sampled for one language, and the characters taken from each.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 4_000
#: Characters compressed at a time; every part of a text counts.
PART_CHARS = 4_000
#: Characters of distinct words from which on a text needs the margin learned for that length.
LENGTHS = [25, 50, 100, 150, 200, 300, 400, 800, 1600]
#: Labelled texts, of all languages together, that the margins are learned from.
TRIAL_TEXTS = 1_000
#: Losing a text in a known language is as bad as accepting this many in unknown ones.
LOSS_WEIGHT = 30
#: The prediction for a text that is NULL or has no letter.
UNDETERMINED = "und"

_WORDS = regex.compile(r"\p{L}+")
# short matches are common between related words
_SETTINGS = {"min_match": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}


def distinct_words(text: str) -> str:
    """The lower-cased words of a text, each once, separated by spaces.

    Repetition compresses well in any language, so it would only blur the margins.
    """
    return " ".join(["", *dict.fromkeys(_WORDS.findall(text.lower())), ""])


class Dictionaries(dict[str, bytes]):
    """The dictionary of every language, and the least margin for texts of each of ``LENGTHS``."""

    margins: list[float] = [0.0] * len(LENGTHS)


def _dictionaries(texts: dict[str, list[str]]) -> Dictionaries:
    found = {lang: distinct_words(" ".join(own)) for lang, own in texts.items()}
    return Dictionaries({lang: words.encode()[:DICTIONARY_BYTES] for lang, words in found.items() if words.strip()})


def least_margins(texts: dict[str, list[str]]) -> list[float]:
    """The margin for each of ``LENGTHS`` that best parts texts in known languages from others.

    One half of the texts makes dictionaries, the other is classified with all
    of them and again without that of its own language.
    """
    model = Classifier(_dictionaries({lang: own[::2] for lang, own in texts.items()}))
    trials = max(1, TRIAL_TEXTS // max(1, len(texts)))
    words = [(lang, distinct_words(text)) for lang, own in texts.items() for text in own[1::2][:trials]]
    out = [0.0]
    for least, most in zip(LENGTHS, [*LENGTHS[1:], 2 * LENGTHS[-1]]):
        known, unknown = [], []
        for number, (lang, letters) in enumerate(words):
            length = least + (most - least) * (number % 10) // 10
            if len(letters) >= length and lang in model.compressors:
                sizes = model.sizes(letters[:length])
                known.append(margin(sizes))
                del sizes[lang]
                unknown.append(margin(sizes))
        if not known or len(model.compressors) < 3:
            out.append(out[-1])
            continue
        known, unknown = np.sort(known), np.sort(unknown)
        limits = np.append(0, np.nextafter(unknown, 1))
        lost = np.searchsorted(known, limits) / len(known)
        passed = 1 - np.searchsorted(unknown, limits) / len(unknown)
        out.append(float(limits[(LOSS_WEIGHT * lost + passed).argmin()]))
    return out[1:]


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Dictionaries:
    """A dictionary for every language, from about ``SAMPLE_TEXTS`` of its texts spread over all rows."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = saved(known.groupBy("lang").count())
    # one hash decides which texts are sampled, so repeated runs learn the same
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    sample = known.join(F.broadcast(counts), "lang").where(place * F.col("count") < SAMPLE_TEXTS)
    # a long text gives a part from anywhere in it
    begin = F.pmod(F.xxhash64(F.lit("part"), "text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
    part = F.substring("text", (begin + 1).cast("int"), F.lit(SAMPLE_CHARS))
    rows = sample.select("lang", place.alias("place"), part.alias("text")).distinct().collect()
    texts: dict[str, list[str]] = {row.lang: [] for row in rows}
    for row in sorted(rows, key=lambda r: (r.lang, r.place, r.text)):
        texts[row.lang].append(row.text)
    # commoner languages first: they win when a short text compresses equally well
    order = [row.lang for row in counts.orderBy(F.desc("count"), "lang").collect()]
    texts = {lang: texts[lang] for lang in order if lang in texts}
    found = _dictionaries(texts)
    found.margins = least_margins(texts)
    return found


def margin(sizes: dict[str, int]) -> float:
    """By how much the smallest of some compressed sizes falls short of the next one, from 0 to 1."""
    best, *others = sorted(sizes.values())
    return 1 - best / others[0] if others else 1.0


class Classifier:
    """Compressed sizes of a text under every dictionary."""

    def __init__(self, dictionaries: Dictionaries):
        self.compressors = {}
        self.margins = [0.0, *dictionaries.margins]
        settings = zstandard.ZstdCompressionParameters.from_level(3, **_SETTINGS)
        for lang, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=known)

    def sizes(self, letters: str) -> dict[str, int]:
        """Compressed sizes of some distinct words by language."""
        sizes = dict.fromkeys(self.compressors, 0)
        for begin in range(0, len(letters), PART_CHARS):
            part = letters[begin : begin + PART_CHARS].encode()
            for lang, compressor in self.compressors.items():
                sizes[lang] += len(compressor.compress(part))
        return sizes

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is accepted."""
        letters = distinct_words(text or "")
        if not letters.strip() or not self.compressors:
            return UNDETERMINED, 0.0, False
        sizes = self.sizes(letters)
        sure = margin(sizes)
        return min(sizes, key=sizes.get), min(1.0, 0.5 + 5 * sure), sure >= self.margins[bisect(LENGTHS, len(letters))]


def identify(docs: DataFrame, dictionaries: Dictionaries, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to all rows of ``docs``.

    A text that is NULL or has no letter gets ``und`` with score 0 and is
    rejected. So is a text whose two best languages are closer than the margin
    learned for its length, as in languages without labelled texts. Equal sizes go to the language with more labelled texts. Columns
    of ``docs`` with the same names as the added ones are replaced.
    """
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_accepted": pa.bool_()}
    docs = docs.drop(*added)
    place = docs.columns.index(text_col)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(dictionaries)  # DICTIONARY_BYTES for each language

    def classify(batches):
        model = Classifier(shared.value)
        for batch in batches:
            found = [model.classify(text.as_py()) for text in batch.column(place)]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = StructType(list(docs.schema.fields)).add("lang_pred", "string").add("lang_score", "double").add("lang_accepted", "boolean")
    return docs.mapInArrow(classify, schema)
