"""Benchmark decontamination: which documents hold passages of benchmark items.

An item is cut into windows of ``WINDOW`` consecutive words; a document is
contaminated when it holds any of them word for word. The search is a set join
with prefix filtering. A window's tokens are its shingles of ``SHINGLE`` words,
ordered by how often the corpus has them. A text that contains the whole window
contains its rarest shingle, so one shingle per window is the necessary prefix:
only it is joined. Its place in the window gives the only start at which the
window can lie in the document (positional bound), which must leave room for the
whole window (length bound), and the words there are then compared one by one.
Windows with a shingle that the corpus lacks are dropped before the join.

Documents stream past a broadcast table of benchmark windows, so no text is
shuffled; only matches are, grouped by document. Benchmarks of more than
``BROADCAST_ROWS`` windows are joined by shuffling instead. Then a token carries no
more than its place, and only documents with a matching token have their words
compared in a second step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.tables import stored
from cellmeter.llm.text import (BROADCAST_ROWS, END_OF_DOCUMENT, NO_WINDOW, NOT_ALPHANUMERIC, covered_words, hashed, let,
                                lower_ascii, small, window_hashes, words)

WINDOW = 10
SHINGLE = 5


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(window, items)``: each distinct window of words with the ids of the items that hold it.

    An item shorter than a window is one window; an item without words has none.
    """
    w = F.col("w")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - window + 1, F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item"),
                         words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("w"))
            .where(F.size(w) > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice(w, i, window))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _shingles(w: Column, widths: list[int]) -> Column:
    """Shingle hashes of a text for each width; the i-th of each width starts at word i.

    Each width's list is padded to one entry per word.
    """
    padded = [F.concat(window_hashes(h, n), F.array_repeat(F.lit(NO_WINDOW).cast("long"),
                                                           F.least(F.size(w), F.lit(n - 1))))
              for n in widths for h in [hashed(w)]]
    return F.concat(*padded)


def _prefixes(windows: DataFrame, docs: DataFrame, widths: list[int], shingle: int) -> DataFrame:
    """``windows`` with their rarest shingle and its place; none for windows that the corpus cannot hold."""
    w = F.col("window")
    own = F.concat(*[F.when(F.least(F.size(w), F.lit(shingle)) == n, window_hashes(hashed(w), n))
                     .otherwise(F.array().cast("array<long>")) for n in widths])
    tokens = windows.select("window", "items", F.posexplode(own).alias("place", "token"))
    wanted = small(tokens.select("token").distinct())
    counts = (docs.select(let(F.col("w"), lambda x: _shingles(x, widths)).alias("tokens"))
              .select(F.explode_outer("tokens").alias("token"))
              .join(wanted, "token", "left_semi").groupBy("token").count())
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "token")).alias("rarest")
    return (tokens.join(counts, "token", "left").groupBy("window").agg(F.first("items").alias("items"), rarest)
            .where(F.col("rarest.count") > 0)
            .select("rarest.token", "rarest.place", "window", "items"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the document's words inside benchmark passages and
    ``items`` holds the sorted ids of the items they come from. Null and empty
    texts have no words and are clean; rows that share a ``doc_id`` count as one
    document. Without items every document is clean. Letter case A to Z and
    punctuation do not matter.
    """
    windows = item_windows(items, window)
    lengths = windows.select(F.least(F.size("window"), F.lit(shingle)).alias("n")).distinct().collect()
    widths = sorted(r.n for r in lengths) or [shingle]  # at most ``shingle`` numbers
    texts = docs.select("doc_id", words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("w"))
    prefixes = stored(_prefixes(windows, texts, widths, shingle), "benchmark-prefixes")
    few = prefixes.limit(broadcast_rows + 1).count() <= broadcast_rows
    found = (_by_broadcast if few else _by_shuffle)(texts, prefixes, widths)
    return (found.groupBy("doc_id")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 covered_words(F.collect_set("span")).cast("long").alias("n_hit"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def _holds(w: Column, start: Column, window: Column) -> Column:
    """Whether ``window`` stands in the words ``w`` from place ``start`` on."""
    n = F.size(window)
    return (start >= 0) & (start + n <= F.size(w)) & (F.slice(w, F.greatest(start, F.lit(0)) + 1, n) == window)


def _by_broadcast(texts: DataFrame, prefixes: DataFrame, widths: list[int]) -> DataFrame:
    """``(doc_id, n_words, items, span)`` for every window in every text, and a row without window for each text."""
    end = texts.sparkSession.range(1).select(
        F.lit(END_OF_DOCUMENT).cast("long").alias("token"), F.lit(None).cast("int").alias("place"),
        F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast("array<string>").alias("items"))
    w, start = F.col("w"), F.col("start")
    tokens = F.concat(let(w, lambda x: _shingles(x, widths)), F.array(F.lit(END_OF_DOCUMENT).cast("long")))
    return (texts.select("doc_id", "w", tokens.alias("tokens"))
            .select("doc_id", "w", F.posexplode_outer("tokens").alias("at", "token"))
            .join(F.broadcast(prefixes.unionByName(end)), "token")
            .withColumn("start", F.col("at") % F.greatest(F.size("w"), F.lit(1)) - F.col("place"))
            .where(F.col("window").isNull() | _holds(w, start, F.col("window")))
            .select("doc_id", F.when(F.col("window").isNull(), F.size(w)).alias("n_words"), "items",
                    F.when(F.col("window").isNotNull(), F.struct("start", (start + F.size("window")).alias("end"))).alias("span")))


def _by_shuffle(texts: DataFrame, prefixes: DataFrame, widths: list[int]) -> DataFrame:
    """The same rows for a benchmark too large to broadcast. Equal texts with one id are one text."""
    keyed = texts.withColumn("hash", F.xxhash64("w"))
    matches = (keyed.select("doc_id", "hash", F.size("w").alias("n"), let(F.col("w"), lambda x: _shingles(x, widths)).alias("tokens"))
               .select("doc_id", "hash", "n", F.posexplode_outer("tokens").alias("at", "token"))
               .join(prefixes, "token")
               .select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"),
                       F.struct((F.col("at") % F.col("n") - F.col("place")).alias("start"), "window", "items").alias("match"))
               .groupBy("_id", "_hash").agg(F.collect_set("match").alias("matches")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    held = F.filter("matches", lambda m: _holds(F.col("w"), m["start"], m["window"]))
    rows = F.transform(held, lambda m: F.struct(m["items"].alias("items"), F.struct(
        m["start"].alias("start"), (m["start"] + F.size(m["window"])).alias("end")).alias("span")))
    return (keyed.join(small(matches), same, "left").select("doc_id", F.size("w").alias("n_words"), F.explode_outer(rows).alias("row"))
            .select("doc_id", "n_words", "row.items", "row.span"))
