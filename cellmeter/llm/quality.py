"""Quality rules: fixed checks on a document's words and lines, then a likelihood
ratio that asks whether its words read like trusted text or like the raw corpus.

The ratio hashes every word and every pair of neighbouring words into a fixed
number of buckets. Bucket frequencies over the trusted documents and over the
whole corpus give two smoothed multinomials; a document's score is the mean of
log(trusted / corpus) over its n-grams, so long and short documents compare.
A text that occurs many times counts once, so that good text is not rejected for
being common. A document is kept when it passes the fixed checks and scores no lower
than the limit, which follows from the scores of the trusted documents: the same
texts always get the same verdict.

Everything is built-in Spark expressions. The corpus is read for text hashes, counts
and scores, and no text is ever shuffled. If the trusted documents are too many to be
known to every executor, each document's buckets are shuffled once, at two bytes each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.tables import stored
from cellmeter.llm.text import hashed, let, shifted, small, window_hashes, words

BUCKETS = 8192
#: A document that scores lower is rejected if it also lies this many standard deviations below the trusted mean.
MIN_SCORE = -0.1
DEVIATIONS = 5
#: A text counts by one over its copies if it makes up more than this share of all documents; rarer ones hardly matter.
COMMON = 1 / 200_000
#: An n-gram of a text without copies.
UNIT = 1 << 20
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()


def _buckets(word_hashes: Column, buckets: int) -> Column:
    """Bucket of every word, then of every pair of neighbouring words."""
    return let(word_hashes, lambda h: F.transform(
        F.concat(h, window_hashes(h, 2)), lambda x: F.pmod(x, F.lit(buckets)).cast("int")))


def _common_texts(marked: DataFrame, documents: int) -> DataFrame:
    """``(hash, copies, trusted_copies)`` of texts that are common, or that several trusted documents have.

    Shares bound the result: there are at most one over ``COMMON`` of the first, and as many of the second as
    trusted documents.
    """
    return (marked.groupBy("hash").agg(F.count("*").alias("copies"), F.count("_trusted").alias("trusted_copies"))
            .where(((F.col("copies") > 1) & (F.col("copies") >= COMMON * documents)) | (F.col("trusted_copies") > 1)))


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``weights``: for each bucket, log(trusted frequency / corpus frequency).

    The trusted counts are smoothed by ``buckets`` imaginary n-grams drawn like
    the corpus, so that few trusted documents give weights near zero, and none
    gives zero: then only the fixed checks decide.
    """
    ids = trusted.select(F.col("doc_id").alias("_id")).withColumn("_trusted", F.lit(1))

    def marked(*columns: Column) -> DataFrame:
        return docs.select("doc_id", F.xxhash64("text").alias("hash"), *columns).join(ids, F.col("doc_id") == F.col("_id"), "left")

    common = small(stored(_common_texts(marked(), docs.count()), "quality-common-texts"))
    narrow = "array<smallint>" if buckets <= 1 << 15 else "array<int>"
    once = [F.ceil(F.lit(UNIT) / F.greatest(copies, F.lit(1))).alias(copies) for copies in ("copies", "trusted_copies")]
    grams = (marked(_buckets(hashed(words(F.col("text"))), buckets).cast(narrow).alias("grams")).join(common, "hash", "left")
             .select("_trusted", *once, "grams")
             .select("_trusted", "copies", "trusted_copies", F.explode_outer("grams").alias("bucket")))
    seen = grams.groupBy("bucket").agg(F.sum("copies").alias("corpus"),
                                       F.sum(F.when(F.col("_trusted") == 1, F.col("trusted_copies"))).alias("trusted"))
    both = (docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
            .join(seen, "bucket", "left").na.fill(0))
    extra = buckets * UNIT
    return both.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("counts"),
        F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"),
    ).select(F.transform("counts", lambda c: F.when(c["corpus"] == 0, 0.0).otherwise(F.log(
        (c["trusted"].cast("double") * F.col("corpus") / c["corpus"] + extra) / (F.col("trusted") + extra)))).alias("weights"))


def _score(grams: Column) -> Column:
    total = F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.get("weights", b))
    return F.when(F.size(grams) == 0, 0.0).otherwise(total / F.size(grams))


def score_limit(docs: DataFrame, trusted: DataFrame, weights: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``limit``: ``MIN_SCORE``, or less where trusted documents themselves score lower or vary more,
    as in a small corpus or one with languages that few of them are written in."""
    score = let(_buckets(hashed(words(F.col("text"))), buckets), _score)
    scores = docs.select("doc_id", "text", weights.scalar().alias("weights")).select("doc_id", score.alias("score"))
    # an inner join, since Spark would move a semi-join below the scores and shuffle texts for it
    return scores.join(trusted.select("doc_id"), "doc_id").agg(F.least(F.lit(MIN_SCORE), F.coalesce(
        F.round(F.avg("score") - DEVIATIONS * F.stddev_pop("score"), 9), F.lit(MIN_SCORE))).alias("limit"))


def _repeated_words(word_hashes: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``width`` words that the text holds more than once."""
    def covered(starts: Column) -> Column:
        gaps = shifted(starts, 1, lambda a, b: F.least(b - a, F.lit(width)))
        return F.aggregate(gaps, F.lit(width), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda p: F.filter(
            shifted(p, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))), F.isnotnull))
        return let(F.sort_array(F.array_distinct(F.flatten(twins))), covered)

    return let(window_hashes(word_hashes, width), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(0))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def quality_rules(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with a struct ``judged``: the counts behind the fixed checks, ``score`` and ``kept``.

    A null or empty text has no words, scores 0 and fails the fixed checks.
    Each row is judged by itself, so repeated rows get equal verdicts.
    """
    trusted = small(stored(trusted.select("doc_id").distinct(), "quality-trusted"))
    weights = stored(bucket_weights(docs, trusted, buckets), "quality-weights")
    limit = stored(score_limit(docs, trusted, weights, buckets), "quality-limit")
    text = F.coalesce("doc.text", F.lit(""))

    def judged(w: Column) -> Column:
        return let(hashed(w), lambda hashes: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            let(_buckets(hashes, buckets), _score).alias("score")))

    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        return F.struct(
            *[found[name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "score")],
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _duplicate_lines(text).cast("long").alias("n_dup_lines"),
            failed.alias("base_failed"), (~failed & (found["score"] >= F.col("limit"))).alias("kept"))

    # one expression makes the whole verdict, so a filter on any part of it computes it once
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "judged"]).alias("doc"),
                       weights.scalar().alias("weights"), limit.scalar().alias("limit"))
    return rows.select("doc.*", let(let(words(F.col("doc.text")), judged), verdict).alias("judged"))
