"""Removing lines that repeat an earlier line, word for word or but for one word.

Two lines within one word edit become equal when the edited word is deleted.
Every line therefore joins with others on the hashes of its deletion
neighbourhood: the line without word i, and the line with a gap before word i.
Lines that share such a hash for the same i are at most one edit apart. Each
group keeps its earliest line, so no group is ever expanded into pairs.

One edit leaves the first or the second half of a line intact. A first pass
over the hashes of halves thus finds the few lines with a possible partner, and
only these get a neighbourhood. Column functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.components import saved, small_or_shuffled, with_computed
from logloom.session import drop_spent_files

#: Lines with fewer words only count as copies when all words agree; one changed word changes too much of them.
MIN_WORDS = 6


def _words(line: Column) -> Column:
    """The words of a line, without the white space around them."""
    return F.array_remove(F.split(F.translate(line, "\t\r\x0b\x0c", " " * 4), " "), "")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    known = docs.where(F.col(id_col).isNotNull())
    return known.select(F.col(id_col).cast("long").alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))


def _half_keys(words: Column, size: Column) -> Column:
    """Hashes of the halves that one edit can leave intact, whatever word it adds, drops or replaces."""
    lengths = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)).cast("array<int>"))
    first = F.transform(lengths, lambda n: F.xxhash64(F.lit("first"), n, F.slice(words, 1, n)))
    last = F.transform(lengths, lambda n: F.xxhash64(F.lit("last"), n, F.slice(words, -n, n)))
    return F.concat(first, last)


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """Rows (place, key) for each deletion and each gap of the given lines (hash, at, words).

    Running sums of word hashes, counted from the front and from the back,
    give the hash of what lies before and after each word in one pass.
    """
    size = F.size("words")
    word = lines.select("hash", "at", size.alias("n"), F.posexplode("words").alias("i", "word"))
    # 40 bits, so that a sum over millions of words does not overflow
    front = F.shiftrightunsigned(F.xxhash64("word", "i"), 24)
    back = F.shiftrightunsigned(F.xxhash64("word", F.col("n") - F.col("i"), F.lit("back")), 24)
    upto = Window.partitionBy("hash").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    word = word.select("hash", "at", "n", "i", front.alias("front"), back.alias("back"))
    whole = Window.partitionBy("hash")
    word = word.select("*", F.sum("front").over(upto).alias("fronts"), F.sum("back").over(upto).alias("backs"), F.sum("back").over(whole).alias("total"))
    before, after = F.col("fronts") - F.col("front"), F.col("total") - F.col("backs")
    deleted = F.struct(F.col("i").alias("place"), F.xxhash64(before, after).alias("key"))
    gap = F.struct(F.col("i").alias("place"), F.xxhash64(before, after + F.col("back")).alias("key"))
    behind = F.struct(F.col("n").alias("place"), F.xxhash64("fronts", F.lit(0).cast("long")).alias("key"))
    variants = F.when(F.col("i") == F.col("n") - 1, F.array(deleted, gap, behind)).otherwise(F.array(deleted, gap))
    return word.select("hash", "at", F.inline(variants))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word added, dropped or replaced."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True)
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines that repeat an earlier line exactly or within one word edit.

    Lines end with LF. Earlier means in a document with a smaller id, or
    further up in the same one. Returns one row for each repeated line: its
    document's id and ``line`` (from 0), and the earliest line it repeats as
    ``first_doc_id`` and ``first_line``. Lines with fewer than ``MIN_WORDS``
    words must repeat exactly, white space aside. Blank lines never count, nor
    do texts that are NULL or have no id.
    """
    lines = _lines(docs, id_col, text_col)
    every = with_computed(lines, words=_words(F.col("text"))).where(F.size("words") > 0)
    at = F.struct("doc", "line").alias("at")
    size = F.size("words")
    halves = F.when(size >= MIN_WORDS, _half_keys(F.col("words"), size))
    hashed = saved(every.select(at, F.xxhash64("words", F.lit(0)).alias("hash"), halves.alias("halves")))
    distinct = hashed.groupBy("hash").agg(F.min(F.struct("at", "halves")).alias("first"), F.count("*").alias("copies"))
    distinct = saved(distinct.select("hash", "first.at", "first.halves", "copies"))

    halves = distinct.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("half")
    close = halves.join(shared, "half", "left_semi").select("hash").distinct()
    close = saved(distinct.join(close, "hash", "left_semi").select("hash", "at.doc", "at.line"))
    # only lines with a possible partner are read again
    drop_spent_files(docs.sparkSession)
    texts = saved(lines.join(small_or_shuffled(close), ["doc", "line"]).select("hash", at, _words(F.col("text")).alias("words")))

    drop_spent_files(docs.sparkSession)
    variants = saved(_neighbourhood(texts))
    groups = variants.groupBy("place", "key").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    partner = variants.join(groups, ["place", "key"]).where("first < at").groupBy("hash").agg(F.min("first").alias("first"))
    # the hashes only propose; the words decide
    earlier = texts.select(F.col("at").alias("first"), F.col("words").alias("first_words"))
    near = partner.join(texts, "hash").join(earlier, "first").where(_within_one_edit(F.col("words"), F.col("first_words"))).select("hash", "first")

    earliest = distinct.select("hash", "at", "copies").join(near, "hash", "left").where("copies > 1 or first is not null")
    earliest = saved(earliest.select("hash", F.coalesce("first", "at").alias("first")))
    drop_spent_files(docs.sparkSession)
    found = hashed.select("hash", "at").join(small_or_shuffled(earliest), "hash").where("first < at")
    return found.select(F.col("at.doc").alias(id_col), "at.line", F.col("first.doc").alias(f"first_{id_col}"), F.col("first.line").alias("first_line"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with repeated lines cut from the text.

    Documents of which nothing but white space is left are dropped; those
    whose text had no repeated line stay as they are, empty and NULL ones
    included.
    """
    cut = repeated_lines(docs, id_col, text_col).groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line").alias("_cut"))
    joined = docs.join(cut, F.col(id_col) == F.col("_id"), "left")
    lines = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_cut", i))
    text = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n"))
    left = joined.withColumn(text_col, text).where(F.col("_cut").isNull() | F.col(text_col).rlike(r"\S"))
    return left.select(*docs.columns)
