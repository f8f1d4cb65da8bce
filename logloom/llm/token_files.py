"""Token ids of a document table in compact files, with quick access to single documents.

Each document is compressed on its own, so that one can be read without the
others. Short documents compress badly alone; they share a zstandard
dictionary, trained on the serialized ids of a sample. A folder holds

* ``dictionary``: the dictionary and its SHA-256 digest;
* ``shards``: compressed documents one after the other in ascending id order,
  with an index of their ids, token counts and places, and the digest of the
  dictionary they need;
* ``parts``: how many tokens come before the first shard of each part.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.components import saved
from logloom.llm.word_ids import WordEncoder

#: The dictionary is trained on about this many texts (twice as many at most) of up to so many bytes;
#: longer ones compress well alone.
SAMPLE_TEXTS, SAMPLE_BYTES = 1000, 16_384
DICTIONARY_BYTES = 65_536
#: Bytes of compressed documents in a shard; a longer document has a shard of its own.
SHARD_BYTES = 1 << 20
#: Bytes of text encoded at once.
SLICE_BYTES = 1 << 20

_SHARD = "part int, start long, dictionary string, first_id long, last_id long, ids array<long>, counts array<long>, ends array<long>, data binary"


def _slices(lengths: np.ndarray, most: int):
    """Row ranges whose lengths add up to ``most``, or single longer rows."""
    at = np.concatenate([[0], np.cumsum(lengths)])
    begin = 0
    while begin < len(lengths):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
        yield begin, end
        begin = end


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1])


def _serialized(encoder: WordEncoder, texts: pa.Array, end_id: int, kind: str) -> list[bytes]:
    """The ids of each text and the end id, as little-endian integers."""
    ids, at = encoder.encode(texts)
    ids = np.insert(ids.astype(kind), at[1:], end_id)
    at = at + np.arange(len(at))
    return [ids[begin:end].tobytes() for begin, end in zip(at[:-1], at[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that it keeps the words it has learned."""
    return WordEncoder(Tokenizer.from_str(definition))


def _trained(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; too few samples to train on serve as one themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write the files to the new folder ``path``.

    NULL and empty texts have the end id alone. Documents are ordered by id,
    a NULL id first; repeated ids are kept, each with its own tokens. Other
    columns are ignored, and an empty table gives files without documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # one vocabulary, some MB
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    one_in = F.pmod(F.xxhash64("id"), F.lit(max(1, rows.count() // SAMPLE_TEXTS)))
    short = rows.where((one_in == 0) & (F.octet_length("text") <= SAMPLE_BYTES)).limit(2 * SAMPLE_TEXTS)
    encoder = WordEncoder(Tokenizer.from_str(definition.value))
    kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    texts = pa.array([row.text for row in short.collect()], pa.string())
    content = _trained(_serialized(encoder, texts, end_id, kind))
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, kind, content)], "dictionary string, kind string, content binary").write.parquet(f"{path}/dictionary")

    def compress(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        own = _encoder(definition.value)
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=True)
        width = np.dtype(kind).itemsize
        for batch in batches:
            for begin, end in _slices(_byte_lengths(batch.column(1)), SLICE_BYTES):
                ids = _serialized(own, batch.column(1).slice(begin, end - begin), end_id, kind)
                counts = pa.array([len(one) // width for one in ids], pa.int64())
                frames = pa.array([packer.compress(one) for one in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), counts, frames], ["id", "count", "frame"])

    def gather(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths = _byte_lengths(batch.column(2))
            for begin, end in _slices(lengths, SHARD_BYTES):
                ids, counts, frames = (column.slice(begin, end - begin) for column in batch.columns)
                row = {"part": part, "start": start, "dictionary": digest, "first_id": ids[0].as_py(), "last_id": ids[-1].as_py(),
                       "ids": ids.to_pylist(), "counts": counts.to_pylist(), "ends": np.cumsum(lengths[begin:end]).tolist(),
                       "data": b"".join(frames.to_pylist())}
                start += sum(row["counts"])
                yield pa.RecordBatch.from_pylist([row], schema)

    whole, many = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("start", whole), ("dictionary", pa.string()), ("first_id", whole), ("last_id", whole),
                        ("ids", many), ("counts", many), ("ends", many), ("data", pa.binary())])
    encoded = saved(rows.mapInArrow(compress, "id long, count long, frame binary"))
    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "frame")
    ordered.mapInArrow(gather, _SHARD).write.option("compression", "none").parquet(f"{path}/shards")
    # one row for each task that wrote shards
    totals = spark.read.schema(_SHARD).parquet(f"{path}/shards").groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals.select("part", before.cast("long").alias("before")).write.parquet(f"{path}/parts")


def _documents(shards: DataFrame, path: str, wanted: int | None = None) -> DataFrame:
    spark = shards.sparkSession
    (kept,) = spark.read.parquet(f"{path}/dictionary").collect()
    if hashlib.sha256(kept.content).hexdigest() != kept.dictionary:
        raise ValueError(f"the dictionary in {path} is damaged")
    content, digest, kind = bytes(kept.content), kept.dictionary, kept.kind

    def unpack(batches):
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for row in range(len(batch)):
                before, start, needs, ids, counts, ends, data = (column[row] for column in batch.columns)
                if needs.as_py() != digest:
                    raise ValueError(f"a shard in {path} needs another dictionary")
                ids, counts, ends = ids.values, counts.values.to_numpy(), ends.values.to_numpy()
                starts = before.as_py() + start.as_py() + np.cumsum(counts) - counts
                places = np.arange(len(ids)) if wanted is None else np.flatnonzero(ids.to_numpy(zero_copy_only=False) == wanted)
                data = memoryview(data.as_buffer())
                for begin, end in _slices(counts[places], SHARD_BYTES):
                    some = places[begin:end]
                    tokens = [np.frombuffer(reader.decompress(data[ends[i - 1] if i else 0 : ends[i]]), dtype=kind).astype("<u4").tobytes() for i in some.tolist()]
                    columns = [ids.take(pa.array(some)), pa.array(starts[some]), pa.array(counts[some]), pa.array(tokens, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one row for each task that wrote shards
    placed = shards.join(parts, "part").select("before", "start", "dictionary", "ids", "counts", "ends", "data")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    return _documents(spark.read.schema(_SHARD).parquet(f"{path}/shards"), path)


def read_one(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The rows of :func:`read` with this id; only its own bytes are decompressed."""
    shards = spark.read.schema(_SHARD).parquet(f"{path}/shards").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    return _documents(shards, path, doc_id)
