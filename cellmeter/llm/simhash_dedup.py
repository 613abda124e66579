"""Near-duplicate documents by 64-bit SimHash fingerprints and vantage-point trees.

A fingerprint summarises a document's word shingles; near copies differ in few
bits. All pairs of fingerprints within ``max_bits`` bits are found exactly, with
vantage-point trees at two levels:

1. A tree over a bounded sample of fingerprints cuts the Hamming space into
   shards: each node sends fingerprints within its radius of its vantage point
   one way and the rest the other way. By the triangle inequality, only shards
   whose side of a radius lies within ``max_bits`` can hold a partner, so each
   fingerprint visits those besides its own.
2. Each shard's fingerprints and visitors are searched by the same rule, down to
   small blocks that are compared bit by bit.

A shard returns a spanning forest of its links, never all pairs of a dense group,
and the forests meet in a distributed connected-components job. Equal
fingerprints are searched once, so thousands of exact copies cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.components import connected_components
from cellmeter.llm.tables import stored
from cellmeter.llm.text import let, lower_ascii, words

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints that fit the tree of shards; all of them are then sorted into it.
SAMPLE = 262_144
#: Fingerprints that a shard should hold.
SHARD_CODES = 10_000
#: Fingerprints that are compared without further splitting.
BLOCK = 256

Tree = int | tuple[int, int, "Tree", "Tree"]


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of all runs of ``width`` words joined by a space; of the whole text if it is shorter."""
    def joined(w: Column) -> Column:
        runs = w
        for later in range(1, width):
            n = F.greatest(F.size(w) - later, F.lit(0))
            runs = F.zip_with(F.slice(runs, 1, n), F.slice(w, later + 1, n), lambda a, b: F.concat_ws(" ", a, b))
        return runs

    return let(words(lower_ascii(text)), lambda w: F.transform(
        F.when(F.size(w) >= width, joined(w)).when(F.size(w) > 0, F.array(F.array_join(w, " ")))
        .otherwise(F.array().cast("array<string>")), lambda s: F.xxhash64(s)))


def _majority(hashes: np.ndarray) -> int:
    """The 64 bits that are set in more than half of the hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.ascontiguousarray(hashes[at:at + (1 << 16)]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, code)``; a text without words, empty or null, has code 0."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            codes = [_majority(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), shingle_hashes(F.col("text"), width).alias("hashes"))
    return rows.mapInArrow(summed, "doc_id long, code long")


def _distance(codes: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(codes ^ np.int64(vantage))


def _divide(codes: np.ndarray, reach: int) -> tuple[int, int] | None:
    """A vantage point and a radius that leave at least a fifth on each side.

    Of several radii it takes the one with the fewest fingerprints within reach
    of both sides. None if the fingerprints cannot be divided so.
    """
    for vantage in codes[np.linspace(0, len(codes) - 1, 5).astype(int)]:
        counts = np.bincount(_distance(codes, vantage), minlength=65)
        inside = np.cumsum(counts)
        radii = [r for r in range(64) if 0.2 * len(codes) <= inside[r] <= 0.8 * len(codes)]
        if radii:
            return int(vantage), min(radii, key=lambda r: counts[max(r - reach + 1, 0):r + reach + 1].sum())
    return None


def shard_tree(sample: np.ndarray, leaf: float, reach: int) -> tuple[Tree, int]:
    """A vantage-point tree whose leaves hold about ``leaf`` of the sample, and how many leaves it has."""
    leaves = 0

    def grow(codes: np.ndarray) -> Tree:
        nonlocal leaves
        cut = _divide(codes, reach) if len(codes) > leaf else None
        if cut is None:
            leaves += 1
            return leaves - 1
        near = _distance(codes, cut[0]) <= cut[1]
        return (*cut, grow(codes[near]), grow(codes[~near]))

    return grow(sample), leaves


def _visits(tree: Tree, codes: np.ndarray, at: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the positions of the codes that it may hold a partner for."""
    if not len(at):
        return
    if isinstance(tree, int):
        yield tree, at
        return
    vantage, radius, inner, outer = tree
    d = _distance(codes[at], vantage).astype(int)
    yield from _visits(inner, codes, at[d - reach <= radius], reach)
    yield from _visits(outer, codes, at[d + reach > radius], reach)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node connected with each of the nodes 0 to n - 1."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def linked(codes: np.ndarray, own: np.ndarray, reach: int) -> np.ndarray:
    """For distinct codes, the position of the smallest code connected with each.

    Links are all pairs within ``reach`` bits of which at least one is ``own``.
    """
    order = np.argsort(codes)
    codes, own = codes[order], own[order]
    root = np.arange(len(codes))
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def merge() -> None:
        nonlocal root
        a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, int)]) for i in (0, 1))
        root = roots(len(codes), np.concatenate([a, np.arange(len(codes))]), np.concatenate([b, root]))
        found.clear()

    def search(points: np.ndarray, queries: np.ndarray) -> None:
        if not len(points) or not len(queries):
            return
        cut = _divide(codes[points], reach) if len(points) > BLOCK else None
        if cut is not None:
            d, e = (_distance(codes[x], cut[0]).astype(int) for x in (points, queries))
            search(points[d <= cut[1]], queries[e - reach <= cut[1]])
            search(points[d > cut[1]], queries[e + reach > cut[1]])
            return
        for at in range(0, len(queries), max(1, (1 << 20) // len(points))):
            some = queries[at:at + max(1, (1 << 20) // len(points))]
            q, p = np.nonzero(np.bitwise_count(codes[some][:, None] ^ codes[points][None, :]) <= reach)
            apart = some[q] != points[p]
            found.append((some[q[apart]], points[p[apart]]))
            if sum(len(f[0]) for f in found) > 1 << 21:
                merge()

    search(np.flatnonzero(own), np.arange(len(codes)))
    merge()
    result = np.empty(len(codes), int)
    result[order] = order[root]
    return result


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, shard_codes: int = SHARD_CODES) -> DataFrame:
    """``(a, b)``: a spanning forest of all pairs of the distinct ``code`` values within ``max_bits`` bits."""
    n = codes.count()
    sample = codes.orderBy(F.xxhash64("code")).limit(SAMPLE).toArrow()["code"].to_numpy()
    tree, shards = shard_tree(sample, max(32, len(sample) * shard_codes / max(n, 1)), max_bits)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            home, everyone = np.empty(len(values), int), np.arange(len(values))
            for shard, at in _visits(tree, values, everyone, 0):
                home[at] = shard
            for shard, at in _visits(tree, values, everyone, max_bits):
                at = at[home[at] <= shard]  # of two shards that share a pair, the later one compares it
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(at), shard, np.int32), "code": values[at], "own": home[at] == shard})

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["code"].to_numpy(np.int64)
        root = linked(values, rows["own"].to_numpy(bool), max_bits)
        moved = root != np.arange(len(values))
        return pd.DataFrame({"a": values[moved], "b": values[root[moved]]})

    return (codes.mapInArrow(route, "shard int, code long, own boolean")
            .repartition(max(1, shards), "shard").groupBy("shard").applyInPandas(links, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_codes: int = SHARD_CODES) -> DataFrame:
    """``(doc_id, code, component_id)``: each document's group, named by its smallest ``doc_id``.

    Documents belong together if a chain of fingerprints leads from one to the
    other with at most ``max_bits`` bits changed at each step. Texts without words
    form one such group. Equal texts always belong together; an empty table gives
    an empty result.
    """
    coded = stored(fingerprints(docs, width), "fingerprints")
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    groups = connected_components(near_links(codes.select("code"), max_bits, shard_codes), "near-links")
    placed = stored(codes.join(groups, codes["code"] == groups["node"], "left")
                    .select("code", "first", F.coalesce("component", "code").alias("component")), "groups")
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(firsts, "component").select("code", "component_id"), "named-groups")
    return coded.join(named, "code").select("doc_id", "code", "component_id")
