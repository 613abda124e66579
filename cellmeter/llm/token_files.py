"""Token files: every document's token ids, packed into as few bits as the vocabulary needs.

A token file set is a Parquet table with one row per block of documents. The
documents are in ascending ``doc_id`` order over all shards and blocks, and each
is followed by an end id. A block's ids are packed back to back, ``width`` bits
each, lowest bit first, so the i-th id starts at bit ``i * width``: any run of
ids can be unpacked without reading what stands before it.

| column | meaning |
| --- | --- |
| shard, block | place of the block: shards in order, blocks in order within a shard |
| width | bits per id |
| doc_ids | documents of the block |
| offsets | where each document's ids start in the block, and where the last one ends |
| payload | the packed ids |
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.word_cache import WordCache

#: A block is closed when it holds at least this many ids.
BLOCK_IDS = 1 << 18
#: How byte-level vocabularies write a leading blank.
BLANK = "\u0120"
#: Words that are encoded as one text.
WORDS_PER_ROW = 500
#: Texts that the tokenizer gets at a time; what it says about each token takes far more memory than the ids.
ROWS_PER_CALL = 40
SCHEMA = "shard int, block int, width int, doc_ids array<long>, offsets array<long>, payload binary"


def bit_width(vocabulary: int) -> int:
    """Bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Packs ids of ``width`` bits, up to 32, in groups of eight that fill ``width`` bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[:len(ids)] = ids
    out = np.zeros((len(groups), width + 8), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * width, 8)
        spread = (groups[:, i] << np.uint64(shift)).astype("<u8")[:, None].view(np.uint8)
        out[:, byte:byte + 5] |= spread[:, :5]
    return out[:, :width].tobytes()[:-(-len(ids) * width // 8)]


def unpack(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block; reads only the bytes that hold them."""
    first = start // 8
    groups = -(-stop // 8) - first
    raw = np.zeros((groups, width + 8), np.uint8)
    part = np.frombuffer(payload, np.uint8)[first * width:(first + groups) * width]
    padded = np.zeros(groups * width, np.uint8)
    padded[:len(part)] = part
    raw[:, :width] = padded.reshape(groups, width)
    out = np.empty((groups, 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * width, 8)
        word = np.zeros((groups, 8), np.uint8)
        word[:, :5] = raw[:, byte:byte + 5]
        out[:, i] = (word.view("<u8")[:, 0] >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.ravel()[start - 8 * first:stop - 8 * first]


@cache
def _encoder(tokenizer_file: str) -> tuple[WordCache, int]:
    """This worker's encoder, which remembers words from task to task, and the size of the vocabulary."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task; more threads would only hold memory
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    starts = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        starts[i] = token.startswith(BLANK)

    def ids(texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), ROWS_PER_CALL):
            for found in tokenizer.encode_batch_fast(texts[at:at + ROWS_PER_CALL], add_special_tokens=False):
                yield np.frombuffer(array("I", found.ids), np.uint32).astype("<u4", copy=False)

    def encode(words: list[str]) -> list[bytes]:
        """Encodes words that begin with their only blank in long rows, and cuts the ids where a blank begins."""
        result = [b""] * len(words)
        rows, others = [], []
        for i, word in enumerate(words):
            alone = len(word) < 2 or word.rfind(" ") != 0 or word[1].isspace() or word[-1].isspace()
            (others if alone else rows).append(i)
        rows = [rows[at:at + WORDS_PER_ROW] for at in range(0, len(rows), WORDS_PER_ROW)]
        for row, found in zip(rows, ids(["".join([words[i] for i in row]) for row in rows])):
            cuts = [*(np.flatnonzero(starts[found]) * 4).tolist(), len(found) * 4]
            raw = found.tobytes()
            for i, a, b in zip(row, cuts[:-1], cuts[1:], strict=True):
                result[i] = raw[a:b]
        for i, found in zip(others, ids([words[i] for i in others])):
            result[i] = found.tobytes()
        return result

    return WordCache(encode), len(starts)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encodes the whole ``text`` of every document and writes a token file set to ``path``.

    ``tokenizer_file`` is a byte-level tokenizer of the ``tokenizers`` library that
    every executor can read. A null text is encoded like an empty one: the end id
    alone. Rows with the same ``doc_id`` are all written, ordered by text hash. A
    longer document than a block has a block of its own.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = _encoder(tokenizer_file)
        width = bit_width(max(vocabulary, end_id + 1))
        shard, block, ids, names, offsets = TaskContext.get().partitionId(), 0, [], [], [0]
        end = np.array([end_id], "<u4").tobytes()

        def closed() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), "<u4"), width)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "width": width, "doc_ids": names, "offsets": offsets,
                "payload": payload}], schema=fields)

        for batch in batches:
            unnamed = iter(batch.column(0).to_pylist())
            for found, ends in encode(batch.column(1)):
                for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    ids += found[start:stop].tobytes(), end
                    names.append(next(unnamed))
                    offsets.append(offsets[-1] + stop - start + 1)
                    if offsets[-1] >= block_ids:
                        yield closed()
                        block, ids, names, offsets = block + 1, [], [], [0]
        if names:
            yield closed()

    fields = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("width", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(packed, SCHEMA).write.parquet(path))


def read_documents(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in a token file set.

    ``start`` counts the ids of all documents before it. The checksum covers the
    document's ids as little-endian 32-bit integers.
    """
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]  # one block at a time, since payloads are large
                offsets = row["offsets"]
                ids = unpack(row["payload"], row["width"], 0, offsets[-1]).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(sums), pa.int32()),
                    "block": pa.array([row["block"]] * len(sums), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(offsets[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    sizes = files.select("shard", "block", F.element_at("offsets", -1).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shard_starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("block_start", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(shard_starts, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("first")))
    found = files.mapInArrow(unpacked, "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["shard", "block"])
            .select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))
