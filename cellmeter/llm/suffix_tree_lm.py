"""Language-model scores from a probabilistic suffix tree over bytes.

The model predicts each byte of a text from a context of up to ``DEPTH`` bytes
before it. Which contexts it keeps depends on the corpus: a context must occur
at least ``MIN_COUNT`` times, and its next-byte distribution must diverge from
that of the context without its first byte by ``MIN_GAIN`` nats in total. A byte
is scored by the longest kept context that ends the text so far, with each
distribution smoothed towards the next shorter kept one and at last towards equal
odds. Both limits are counts of evidence, so the tree grows with the corpus. A
tree of at most ``TREE_ROWS`` rows is sent to every executor; a larger one stays
distributed, and the corpus's distinct byte runs are joined with it.

Texts are lower-cased (A to Z) and their white space is made uniform: words are
separated by one blank and the text ends with an end mark.

For comparison there is a smoothed word-frequency score. Its counts grow with
the vocabulary and are never broadcast whole: only frequent words are, and the
rest are joined by shuffling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.tables import stored
from cellmeter.llm.text import hashed, lower_ascii, words

DEPTH = 5
MIN_COUNT = 4
MIN_GAIN = 20.0
#: Weight, in observations, of the shorter context's distribution.
SMOOTHING = 4.0
#: Rows of a tree that is broadcast, and byte runs whose scores are broadcast when the tree is larger.
TREE_ROWS = 2_000_000
#: Words at least this frequent are broadcast: at most 200,000.
FREQUENT = 5e-6
#: Bytes that are counted or scored at a time.
BLOCK = 1 << 20
#: Texts whose words are counted at a time.
TEXTS = 1_000
#: Slots in which a worker remembers the scores of byte runs; a power of two.
SLOTS = 1 << 19

START, END = "\x00", "\n"


def normalised(text: Column) -> Column:
    """The text's words, separated by one blank; a start mark in the text becomes another control."""
    return F.replace(F.array_join(words(lower_ascii(text)), " "), F.lit(START), F.lit("\x01"))


def _marked(text: Column, depth: int) -> Column:
    """A normalised text between its start marks, one for each byte of context, and its end mark."""
    return F.concat(F.lit(START * depth), text, F.lit(END))


def _runs(texts: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of marked texts: each byte with the ``depth`` bytes before it as one number, and the texts' ends.

    The byte itself is the number's lowest one. Start marks have no number.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
        raw = bytes(8) + texts.buffers()[2][offsets[start]:offsets[stop]].to_pybytes()
        # eight bytes that end at each position, read as one big-endian number
        runs = np.ndarray(len(raw) - 8, ">u8", raw, 1, (1,)).astype(np.uint64) & np.uint64((1 << 8 * (depth + 1)) - 1)
        first = offsets[start:stop] - offsets[start]
        inside = np.ones(len(runs), bool)
        for i in range(depth):
            inside[first + i] = False
        yield runs[inside], np.append(first, len(runs)) - depth * np.arange(stop - start + 1)
        start = stop


class _Slots:
    """A fixed-size table of runs: each has one slot, which holds the latest run that needed it."""

    def __init__(self) -> None:
        self.runs = np.zeros(SLOTS, np.uint64)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each run's slot, and where the slot holds another run."""
        slots = ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)
        return slots, np.flatnonzero(self.runs[slots] != runs)


def count_runs(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(run, n)``: how often each run of ``depth`` + 1 bytes ends at a position of the normalised texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = _Slots(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for runs, _ in _runs(batch.column(0), depth):
                slots, other = table.find(runs)
                new, n = np.unique(runs[other], return_counts=True)
                counts += np.bincount(slots, minlength=SLOTS)
                counts -= np.bincount(slots[other], minlength=SLOTS)
                places, _ = table.find(new)
                free = np.flatnonzero(table.runs[places] == 0)
                _, one = np.unique(places[free], return_index=True)
                taken = free[one]  # later runs with the same slot are passed on uncounted
                table.runs[places[taken]], counts[places[taken]] = new[taken], n[taken]
                left = np.ones(len(new), bool)
                left[taken] = False
                yield pa.RecordBatch.from_arrays([pa.array(new[left].view(np.int64)), pa.array(n[left])], names=["run", "n"])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(table.runs[used].view(np.int64)), pa.array(counts[used])], names=["run", "n"])

    return (texts.select(_marked(F.col("text"), depth)).mapInArrow(counted, "run long, n long")
            .groupBy("run").agg(F.sum("n").alias("n")))


def _contexts(depth: int) -> Column:
    """The contexts of a run's last byte, from none of the bytes before it to all of them.

    A context's number holds its bytes, the latest lowest, below a 1 that marks its length.
    """
    before = F.shiftright("run", 8)
    return F.array(*[before.bitwiseAND((1 << 8 * d) - 1).bitwiseOR(F.lit(1 << 8 * d).cast("long")) for d in range(depth + 1)])


def fit_tree(runs: DataFrame, depth: int = DEPTH, min_count: int = MIN_COUNT, min_gain: float = MIN_GAIN) -> DataFrame:
    """``(context, byte, n, total)`` for the kept contexts, numbered as in ``_contexts``."""
    low = [(1 << 8 * d) - 1 for d in range(depth + 1)]
    seen = (runs.select(F.explode(_contexts(depth)).alias("context"), F.col("run").bitwiseAND(255).alias("byte"), "n")
            .groupBy("context", "byte").agg(F.sum("n").alias("n")))
    totals = seen.groupBy("context").agg(F.sum("n").alias("total"))
    common = stored(seen.join(totals.where((F.col("total") >= min_count) | (F.col("context") == 1)), "context"), "contexts")
    # the context without its first byte: one byte shorter, with the length mark moved down
    length = sum(((F.col("context") >= (1 << 8 * d)).cast("int") for d in range(1, depth + 1)), F.lit(0))
    shorter = F.element_at(F.array(*[F.lit(None).cast("long")] + [
        F.col("context").bitwiseAND(low[d - 1]).bitwiseOR(F.lit(1 << 8 * (d - 1)).cast("long"))
        for d in range(1, depth + 1)]), length + 1)
    parent = common.select(F.col("context").alias("shorter"), "byte", F.col("n").alias("all_n"), F.col("total").alias("all"))
    gain = F.sum(F.col("n") * F.log((F.col("n") / F.col("total")) / (F.col("all_n") / F.col("all"))))
    kept = (common.withColumn("shorter", shorter).join(parent, ["shorter", "byte"])
            .groupBy("context").agg(gain.alias("gain")).where(F.col("gain") >= min_gain).select("context"))
    root = common.where("context = 1")
    return common.join(kept, "context", "left_semi").unionByName(root)


@dataclass
class SuffixTree:
    """The kept contexts as sorted arrays: contexts with their totals, and contexts followed by a byte with counts."""

    contexts: np.ndarray
    totals: np.ndarray
    followed: np.ndarray
    counts: np.ndarray
    depth: int

    @classmethod
    def from_table(cls, tree: DataFrame, depth: int = DEPTH) -> SuffixTree:
        rows = {name: column.to_numpy() for name, column in zip(tree.columns, tree.toArrow().columns)}
        context, total = np.unique(rows["context"], return_index=True)
        key = rows["context"] * 256 + rows["byte"]
        order = np.argsort(key)
        return cls(context, rows["total"][total].astype(float), key[order], rows["n"][order].astype(float), depth)

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's last byte after the bytes before it."""
        runs = runs.view(np.int64)
        p = np.full(len(runs), 1 / 256)
        for d in range(self.depth + 1 if len(self.contexts) else 0):
            context = (runs >> 8) & ((1 << 8 * d) - 1) | (1 << 8 * d)
            at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            key = context * 256 + (runs & 255)
            n = np.minimum(np.searchsorted(self.followed, key), len(self.followed) - 1)
            seen = np.where(self.followed[n] == key, self.counts[n], 0.0)
            p = np.where(self.contexts[at] == context, (seen + SMOOTHING * p) / (self.totals[at] + SMOOTHING), p)
        return np.log10(p)


def score(texts: DataFrame, tree: DataFrame, depth: int = DEPTH, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``(row, score)``: log10 of the model's probability of each normalised text with its end mark."""
    if tree.limit(tree_rows + 1).count() <= tree_rows:
        return _score_by_broadcast(texts, SuffixTree.from_table(tree, depth))
    return _score_by_join(texts, tree, depth, tree_rows)


def _score_by_broadcast(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(tree)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table, values = shared.value, _Slots(), np.zeros(SLOTS)
        for batch in batches:
            at = 0
            for runs, ends in _runs(batch.column(1), model.depth):
                slots, other = table.find(runs)
                found = values[slots]
                new, where = np.unique(runs[other], return_inverse=True)
                logs = model.log10(new)
                found[other] = logs[where]
                places, _ = table.find(new)
                _, one = np.unique(places, return_index=True)
                table.runs[places[one]], values[places[one]] = new[one], logs[one]
                n = len(ends) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(np.add.reduceat(found, ends[:-1]))], names=["row", "score"])
                at += n

    return texts.select(F.col("row").cast("long"), _marked(F.col("text"), tree.depth)).mapInArrow(
        scored, "row long, score double")


def run_scores(runs: DataFrame, tree: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(run, n, log)``: ``runs`` with log10 of the probability of each one's last byte after the bytes before it."""
    asked = runs.select("run", "n", F.explode(_contexts(depth)).alias("context"), F.col("run").bitwiseAND(255).alias("byte"))

    def found(asked: DataFrame, tree: DataFrame, mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
        totals = mark(tree.select("context", "total").distinct())
        counts = mark(tree.select("context", "byte", F.col("n").alias("seen")))
        return asked.join(totals, "context").join(counts, ["context", "byte"], "left")

    # every run asks for the few shortest contexts, so those are broadcast
    short = F.col("context") < 1 << 16
    both = (found(asked.where(short), tree.where(short), F.broadcast)
            .unionByName(found(asked.where(~short), tree.where(~short), lambda side: side)))
    levels = F.sort_array(F.collect_list(F.struct("context", F.coalesce("seen", F.lit(0)).alias("seen"), "total")))
    p = F.aggregate(levels, F.lit(1 / 256), lambda p, c: (c["seen"] + SMOOTHING * p) / (c["total"] + SMOOTHING))
    return both.groupBy("run", "n").agg(F.log10(p).alias("log"))


def _score_by_join(texts: DataFrame, tree: DataFrame, depth: int, frequent: int) -> DataFrame:
    """Scores distinct runs by joins; at most ``frequent`` common runs are summed at once, each other one keeps a row."""
    scores = stored(run_scores(stored(count_runs(texts, depth), "asked-runs"), tree, depth), "run-scores")
    size = scores.agg(F.sum("n")).first()[0] or 0
    top = scores.where(F.col("n") * frequent >= size).select("run", "log").orderBy("run").toArrow()
    shared = texts.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in top.columns))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in batches:
            at = 0
            for runs, ends in _runs(batch.column(1), depth):
                runs, n = runs.view(np.int64), len(ends) - 1
                place = np.minimum(np.searchsorted(known, runs), max(len(known) - 1, 0))
                common = known[place] == runs if len(known) else np.zeros(len(runs), bool)
                found = np.zeros(len(runs))
                found[common] = logs[place[common]]
                ids, rest = batch.column(0).slice(at, n), np.flatnonzero(~common)
                # sums need no partner: negative numbers, which no run has, spread them
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(-1 - at - np.arange(n)), pa.array(np.add.reduceat(found, ends[:-1]))],
                    names=["row", "run", "sum"])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.searchsorted(ends, rest, "right") - 1)), pa.array(runs[rest]),
                     pa.nulls(len(rest), pa.float64())], names=["row", "run", "sum"])
                at += n

    parts = texts.select(F.col("row").cast("long"), _marked(F.col("text"), depth)).mapInArrow(
        summed, "row long, run long, sum double")
    return parts.join(scores.select("run", "log"), "run", "left").groupBy("row").agg(
        F.sum(F.coalesce("sum", "log")).alias("score"))


def _counted(tokens: DataFrame, top: DataFrame) -> DataFrame:
    """``(row, doc_id, key, token, n, logs)``: how often each text has each token.

    The tokens in ``top``, few and frequent, share one row per text, with the sum of their
    ``logs`` and no ``token``; its ``key`` only spreads such rows.
    """
    known = top.select("token", F.log10(F.col("c") + 1).alias("log")).orderBy("token").toArrow()
    shared = tokens.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in known.columns))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, logs = shared.value
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.slice(at, TEXTS)
                lists = some.column("tokens")
                flat, text = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
                place = np.minimum(np.searchsorted(names, flat), max(len(names) - 1, 0))
                common = names[place] == flat if len(names) else np.zeros(len(flat), bool)
                size = len(some)
                sums = np.bincount(text[common], logs[place[common]] if len(names) else None, size)
                rare, owner = flat[~common], text[~common]
                order = np.lexsort((rare, owner))
                rare, owner = rare[order], owner[order]
                first = np.flatnonzero((np.diff(rare, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
                source = pa.array(np.concatenate([np.arange(size), owner[first]]))
                spread = some.column("row").to_numpy() * 0x9E3779B97F4A7C1 + 1
                yield pa.RecordBatch.from_arrays([
                    some.column("row").take(source), some.column("doc_id").take(source),
                    pa.array(np.concatenate([spread, rare[first]])),
                    pa.array(np.concatenate([np.zeros(size, np.int64), rare[first]]), mask=np.arange(len(source)) < size),
                    pa.array(np.concatenate([np.bincount(text[common], minlength=size), np.diff(np.append(first, len(rare)))])),
                    pa.array(np.concatenate([sums, np.zeros(len(first))]), mask=np.arange(len(source)) >= size)],
                    names=["row", "doc_id", "key", "token", "n", "logs"])

    doc_id = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("row", "doc_id", "tokens").mapInArrow(
        counted, f"row long, doc_id {doc_id}, key long, token long, n long, logs double")


def word_scores(texts: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """``(row, doc_id, n_tokens, n_known, train_tokens, base_score)`` from add-one smoothed word frequencies.

    Words and the end of each text are tokens; counts come from the rows where
    ``training`` holds. Each ``row`` is a document of its own, whatever its ``doc_id``.
    """
    end = F.array(F.lit(0).cast("long"))
    tokens = texts.select("row", "doc_id", "training", F.concat(
        hashed(F.array_remove(F.split("text", " "), "")), end).alias("tokens"))
    counts = stored(tokens.where("training").select(F.explode_outer("tokens").alias("token"))
                    .groupBy("token").agg(F.count("*").alias("c")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    rest = _counted(tokens, counts.where(F.col("c") >= max(1.0, frequent * total)))
    joined = (rest.join(counts.withColumnRenamed("token", "key"), "key", "left")
              .withColumn("c", F.when(F.col("token").isNotNull(), F.coalesce("c", F.lit(0)))))
    return (joined.groupBy("row", "doc_id").agg(
        F.sum("n").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("token").isNull() | (F.col("c") > 0), F.col("n"))), F.lit(0)).alias("n_known"),
        F.sum(F.coalesce("logs", F.col("n") * F.log10(F.col("c") + 1))).alias("logs"))
        .select("row", "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(total + distinct + 1))).alias("base_score")))


def score_documents(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """``doc_id``, the counts and the score of ``word_scores``, and the suffix tree's ``score``.

    Both models learn from the rows where ``training`` holds and score all rows,
    each by itself: rows with a repeated or null ``doc_id`` keep their own scores.
    Null and empty texts consist of the end mark alone. Without training rows every
    byte has equal odds.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(training, F.lit(False)).alias("training"),
                               normalised(F.col("text")).alias("text")), "normalised-texts")
    runs = stored(count_runs(texts.where("training"), depth), "byte-runs")
    tree = stored(fit_tree(runs, depth), "suffix-tree")
    return word_scores(texts).join(score(texts, tree, depth), "row").drop("row")
