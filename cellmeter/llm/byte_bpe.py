"""Byte-level BPE as relational queries: DuckDB merges tokens inside each Spark partition.

A piece of text starts as one token per byte. A recursive query joins neighbouring
tokens with the merge table and contracts, in every piece that still has a known
pair, the pair of lowest rank, leftmost first, until no piece changes. Repeats of
that pair in a piece are contracted in the same step, since none of them can
create a pair of lower rank. Decoding joins token ids with the vocabulary and
concatenates the bytes in token order.

Spark deals out the documents; each worker keeps one in-memory database with the
merge table and remembers the words it has merged.
"""

from __future__ import annotations

import base64
import os
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.word_cache import WordCache

#: How a text is split into pieces, each of which is merged by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMORY = "100MB"
#: Pieces that a worker remembers; when full it forgets the later half, as frequent pieces are met early.
CACHED_PIECES = 400_000
#: Characters whose new pieces are merged in one query.
BLOCK_CHARS = 2_000_000
#: New pieces that are merged in one query; it holds every step of each of them until it ends.
QUERY_PIECES = 20_000

#: Pieces of more bytes are mostly runs of one character; they are merged in fewer, larger steps.
LONG_PIECE = 100

#: Contracts one pair per piece and step. A piece's tokens are a list; a pair's rank and place make one number.
MERGE_SQL = """
WITH RECURSIVE merged(step, piece, ids) AS (
    SELECT 0, piece, list(id ORDER BY pos) FROM start GROUP BY piece
    UNION ALL
    (WITH before AS MATERIALIZED (FROM merged),
     pairs AS (
        SELECT piece, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, generate_subscripts(ids[:-2], 1) AS place
        FROM before WHERE len(ids) > 1),
     best AS (SELECT piece, min(id * 1000 + place) AS hit FROM pairs JOIN merges USING (a, b) GROUP BY piece)
     SELECT step + 1, piece, ids[:hit % 1000 - 1] || [(hit // 1000)::INTEGER] || ids[hit % 1000 + 2:]
     FROM before JOIN best USING (piece))
)
SELECT piece, arg_max(ids, step) AS ids FROM merged GROUP BY piece ORDER BY piece
"""

#: Contracts all repeats of a piece's best pair in one step; of overlapping ones (a a a), every other one from the left.
MERGE_LONG_SQL = """
WITH RECURSIVE merged(step, piece, pos, id) AS (
    SELECT 0, piece, pos, id FROM start
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT t.*, m.id AS rank
        FROM (SELECT *, lead(id) OVER (PARTITION BY piece ORDER BY pos) AS next FROM merged) t
        LEFT JOIN merges m ON m.a = t.id AND m.b = t.next),
     best AS (SELECT piece, min(rank) AS best FROM pairs GROUP BY piece HAVING min(rank) IS NOT NULL),
     hits AS (
        SELECT pairs.*, coalesce(rank = best, false) AS hit, row_number() OVER (ORDER BY pos) AS place
        FROM pairs JOIN best USING (piece)),
     contracted AS (
        SELECT *, hit AND (place - coalesce(max(CASE WHEN NOT hit THEN place END)
                      OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING), 0)) % 2 = 1 AS contracts
        FROM hits)
     SELECT step + 1, piece, pos, CASE WHEN contracts THEN rank ELSE id END
     FROM (SELECT *, lag(contracts, 1, false) OVER (ORDER BY pos) AS absorbed FROM contracted) WHERE NOT absorbed)
)
SELECT piece, list(id ORDER BY pos) AS ids
FROM merged SEMI JOIN (SELECT piece, max(step) AS step FROM merged GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

#: A worker's database has one thread, so the aggregate takes the tokens in the order of the subquery.
DECODE_SQL = """
SELECT doc, string_agg(bytes, '') AS text
FROM (SELECT doc, bytes FROM tokens JOIN vocabulary USING (id) ORDER BY pos) GROUP BY doc
"""


def read_ranks(ranks_file: str) -> list[bytes]:
    """The bytes of each token, by rank; a rank is also the token's id."""
    with open(ranks_file, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def merge_pairs(tokens: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Every pair of tokens whose bytes together are a token: left id, right id, id of both."""
    ids = {token: i for i, token in enumerate(tokens)}
    for i, token in enumerate(tokens):
        for cut in range(1, len(token)):
            a, b = ids.get(token[:cut]), ids.get(token[cut:])
            if a is not None and b is not None:
                yield a, b, i


@cache
def _database(ranks_file: str) -> duckdb.DuckDBPyConnection:
    """This worker's database: ``merges (a, b, id)`` and ``vocabulary (id, bytes)``, bytes as characters 0 to 255."""
    tokens = read_ranks(ranks_file)
    spill = os.path.join(tempfile.gettempdir(), f"byte-bpe-{os.getpid()}")  # of this worker alone; made only if needed
    db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY, "temp_directory": spill})
    a, b, ids = (pa.array(x, pa.int32()) for x in zip(*merge_pairs(tokens)))
    pairs = pa.table({"a": a, "b": b, "id": ids})
    names = pa.table({"id": pa.array(range(len(tokens)), pa.int32()), "bytes": [t.decode("latin-1") for t in tokens]})
    db.execute("CREATE TABLE merges AS SELECT * FROM pairs")
    db.execute("CREATE TABLE vocabulary AS SELECT * FROM names")
    return db


@cache
def _byte_ids(ranks_file: str) -> np.ndarray:
    single = {token[0]: i for i, token in enumerate(read_ranks(ranks_file)) if len(token) == 1}
    return np.array([single[b] for b in range(256)], np.int32)


@cache
def _neighbours(ranks_file: str) -> np.ndarray:
    """Which bytes stand side by side in any token, as a table of first and second byte."""
    inside = np.zeros((256, 256), bool)
    for token in read_ranks(ranks_file):
        some = np.frombuffer(token, np.uint8)
        inside[some[:-1], some[1:]] = True
    return inside


def _fragments(raw: bytes, ranks_file: str) -> list[bytes]:
    """A long piece cut between bytes that no token has side by side. No merge can cross such a place, so its
    fragments are merged one by one; this keeps the time for encoded data without blanks in proportion to its length."""
    if len(raw) <= LONG_PIECE:
        return [raw]
    data = np.frombuffer(raw, np.uint8)
    cuts = [0, *(np.flatnonzero(~_neighbours(ranks_file)[data[:-1], data[1:]]) + 1).tolist(), len(raw)]
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


def merge_pieces(pieces: list[str], ranks_file: str) -> list[bytes]:
    """The ids of each piece, as little-endian 32-bit integers."""
    parts = [_fragments(piece.encode("utf-8", "replace"), ranks_file) for piece in pieces]
    merged = iter(_merged([fragment for part in parts for fragment in part], ranks_file))
    return [b"".join(islice(merged, len(part))) for part in parts]


def _merged(raw: list[bytes], ranks_file: str) -> list[bytes]:
    merged = [b""] * len(raw)
    for query, chosen in ((MERGE_SQL, [i for i, r in enumerate(raw) if len(r) <= LONG_PIECE]),
                          (MERGE_LONG_SQL, [i for i, r in enumerate(raw) if len(r) > LONG_PIECE])):
        if not chosen:
            continue
        sizes = [len(raw[i]) for i in chosen]
        start = pa.table({"piece": np.repeat(np.array(chosen, np.int32), sizes),
                          "pos": np.arange(sum(sizes), dtype=np.int32),
                          "id": _byte_ids(ranks_file)[np.frombuffer(b"".join(raw[i] for i in chosen), np.uint8)]})
        db = _database(ranks_file)
        db.register("start", start)
        for batch in db.sql(query).to_arrow_table().to_batches():
            lists = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]) * 4
            ids = lists.flatten().to_numpy().astype("<u4").tobytes()
            for piece, a, b in zip(batch.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                merged[piece] = ids[a:b]
    return merged


@cache
def _words(ranks_file: str) -> WordCache:
    split, known = regex.compile(PATTERN).findall, {}

    def encode(words: list[str]) -> list[bytes]:
        found = [known.get(word) for word in words]  # most words are one piece
        other = [i for i, ids in enumerate(found) if ids is None]
        parts = [split(words[i]) for i in other]
        if len(known) > CACHED_PIECES:
            for piece in list(known)[CACHED_PIECES // 2:]:
                del known[piece]
        new = list({piece for part in parts for piece in part} - known.keys())
        for at in range(0, len(new), QUERY_PIECES):
            some = new[at:at + QUERY_PIECES]
            known.update(zip(some, merge_pieces(some, ranks_file)))
        pa.default_memory_pool().release_unused()
        for i, part in zip(other, parts):
            found[i] = b"".join([known[piece] for piece in part])
        return found

    return WordCache(encode, limit=0, block_chars=BLOCK_CHARS)  # pieces are remembered instead: words share them


def _encoded(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for ids, ends in _words(ranks_file)(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), lists], names=["doc_id", "ids"])
            at += len(lists)


def _decoded(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    db = _database(ranks_file)
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = batch.slice(at, 500)
            lists = some.column(1)
            tokens = pa.table({"doc": pc.list_parent_indices(lists), "id": lists.flatten(),
                               "pos": np.arange(len(lists.flatten()), dtype=np.int32)})
            texts = [b""] * len(some)
            for doc, text in db.execute(DECODE_SQL).fetchall():
                texts[doc] = text.encode("latin-1")
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``(doc_id, ids)`` for the whole ``text`` of every document, without special tokens.

    ``ranks_file`` lists tokens in base64 with their ranks, and must be readable on
    every executor. Null and empty texts have no ids. Each row is encoded by itself.
    """
    return _texts(docs).mapInArrow(lambda batches: _encoded(batches, ranks_file), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` rows as ``(doc_id, ids, bytes)``: what the ids stand for; empty for no ids."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, ranks_file), "doc_id long, ids array<int>, bytes binary")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``decode(encode(docs))`` in one pass, so that a task needs one Python worker and one database, not two."""
    return _texts(docs).mapInArrow(
        lambda batches: _decoded(_encoded(batches, ranks_file), ranks_file), "doc_id long, ids array<int>, bytes binary")
