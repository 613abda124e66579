"""Vector code compression: each part of a vector becomes the number of its nearest codebook entry.

Vectors of whole numbers are cut into equal parts. Every part position has a
codebook, fitted in rounds: assign each part to its nearest entry, then move the
entry to the mean of its parts, rounded down.

The search compares integer Walsh-Hadamard transforms. A transform of length p
multiplies all squared distances by p and puts the slow changes of a part, which
differ most between entries, first. Squared differences are added up in that order,
and an entry is dropped as soon as its sum exceeds the full distance of another one.
No floating point is involved, so ties are real ties and go to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.llm.partials import matrix, summed

PARTS = 8
ENTRIES = 16
ROUNDS = 6


def walsh_hadamard(length: int) -> np.ndarray:
    """The transform for parts of up to ``length`` numbers: a row per pattern of signs, fewest changes first."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < length:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")]


def transformed(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The transforms of ``rows``, which are padded with zeros."""
    return rows @ signs[:, :rows.shape[1]].T


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row the number of the nearest transformed entry, and their scaled squared distance."""
    first = (rows[:, :1] - book[:, 0]) ** 2
    leader = book[first.argmin(axis=1)]
    limit = ((rows - leader) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= limit[:, None])
    spent = first[row, entry]
    for j in range(1, rows.shape[1]):
        spent = spent + (rows[row, j] - book[entry, j]) ** 2
        left = spent <= limit[row]
        row, entry, spent = row[left], entry[left], spent[left]
    starts = np.flatnonzero(np.diff(row, prepend=-1))  # entries of one row stand together, in order
    least = np.minimum.reduceat(spent, starts) if len(starts) else spent
    hits = np.flatnonzero(spent == least[row])
    return entry[hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]], least


class Codebooks:
    """Codebooks for all part positions: ``entries`` has one array per position, with an entry per row."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.signs = walsh_hadamard(entries.shape[2])

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector (row) and part (column): the entry's number and the squared distance to it."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest(transformed(parts[:, i], self.signs), transformed(book, self.signs))
                 for i, book in enumerate(self.entries)]
        codes, distances = (np.stack(column, axis=1) for column in zip(*found))
        return codes, distances // len(self.signs)

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """Per part position and entry: the sum of the parts assigned to it, then their number."""
        parts, (positions, entries, width) = vectors.reshape(len(vectors), len(self.entries), -1), self.entries.shape
        codes, _ = self.assign(vectors)
        total = np.zeros((positions, entries, width + 1), np.int64)
        for i in range(positions):
            np.add.at(total[i, :, :width], codes[:, i], parts[:, i])
            total[i, :, width] = np.bincount(codes[:, i], minlength=entries)
        return total


def fit_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start as the parts of the ``entries`` vectors with the smallest ids; fewer vectors, fewer entries."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").toArrow().column("x")
    start = np.array(first.to_pylist(), np.int64).reshape(-1, parts, width // parts)
    books = Codebooks(start.transpose(1, 0, 2))
    for _ in range(rounds if len(start) else 0):
        total = summed(vectors, (*books.entries.shape[:2], width // parts + 1),
                       lambda batch: books.sums(matrix(batch.column("x"), width)), "long")
        counts = total[:, :, -1:]
        books = Codebooks(np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books.entries))
    return books


def compress(vectors: DataFrame, keep: list[str], parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Each vector's entry numbers and squared error as ``(*keep, codes, error)``, and the codebooks.

    ``vectors`` has ``vec_id`` and ``x``, a list of whole numbers without nulls, and is
    read once per round, so it should be a stored table. All vectors must have one
    length that ``parts`` divides, or the job fails; numbers must lie within 2 to the
    power 25 of zero, or sums could overflow. Equal vectors get equal codes, whatever their ids; a null id
    counts as the largest. No vectors give no rows and empty codebooks.
    """
    first = vectors.select(F.size("x")).first()
    width = first[0] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} numbers cannot be cut into {parts} equal parts")
    columns = [c for c in keep if c not in ("codes", "error")]
    rows = vectors.select(*columns, F.col("x").cast("array<long>").alias("x"))
    books = fit_codebooks(vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")), width, parts, entries, rounds)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = books.assign(matrix(batch.column("x"), width))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.astype(np.int32).ravel()), parts)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], lists.cast(pa.list_(pa.int32())), pa.array(distances.sum(axis=1))],
                names=[*columns, "codes", "error"])

    schema = rows.select(*columns).schema.add("codes", T.ArrayType(T.IntegerType())).add("error", "long")
    return rows.mapInArrow(coded, schema), books
