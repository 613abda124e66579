"""The operators applied to whole tables: each function takes a session and the folder of the tables.

Tables are Parquet datasets named ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings``. Locations of tokenizer files come from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import byte_bpe
from cellmeter.llm.byte_cnn import fit_network, score_quality
from cellmeter.llm.chat_format import canonical_turns, format_turns, summarise
from cellmeter.llm.decontaminate import find_passages
from cellmeter.llm.hilbert_shards import assign_shards
from cellmeter.llm.license_scan import known_phrases, scan_licenses
from cellmeter.llm.quality import quality_rules, trusted_documents
from cellmeter.llm.simhash_dedup import near_duplicates
from cellmeter.llm.suffix_tree_lm import score_documents
from cellmeter.llm.tables import stored
from cellmeter.llm.text import small
from cellmeter.llm.token_files import read_documents, write_tokens
from cellmeter.llm.url_filter import domains, judge_urls, url_parts
from cellmeter.llm.vector_codes import compress
from cellmeter.llm.whitening import whiten
from cellmeter.plans.workspace import new_run_folder

END_OF_TEXT = 2
SHARDS = 8
SHARD_BY = ["source", "lang", "n_chars"]
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: A domain is listed if one of these words stands in its first label.
UNWANTED = ["ads", "adult", "bets", "casino", "pills", "spam"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as packed token files and reads back where each one's ids lie, with a checksum."""
    path = new_run_folder(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT)
    return read_documents(spark.read.parquet(path))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats conversations as training text and reads back digests of their turns and of the text under the loss."""
    return summarise(format_turns(canonical_turns(records)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's url, by rules and a list of unwanted domains."""
    pages = table(spark, folder, "pages")
    names = pages.select(url_parts(F.col("url"))[0].alias("host")).distinct().select(
        F.explode(domains(F.col("host"))).alias("name"))
    labels = F.split(F.substring_index("name", ".", 1), "-")
    unwanted = names.where(F.arrays_overlap(labels, F.array(*map(F.lit, UNWANTED)))).distinct()
    return judge_urls(pages, URL_RULES, unwanted)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    ids = byte_bpe.round_trip(table(spark, folder, "documents"), ranks)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2("bytes", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts, score and verdict for every document."""
    trusted = trusted_documents(table(spark, folder, "labels"))
    return quality_rules(table(spark, folder, "documents"), trusted).select(
        "doc_id", "judged.n_words", "judged.word_chars", "judged.n_symbols", "judged.n_dup_lines",
        "judged.n_repeat_words", "judged.base_failed", "judged.kept", "judged.score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(table(spark, folder, "documents"), known_phrases(spark))
    exact = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(exact, lambda p: p["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, in the order of a Hilbert curve over the metadata."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", *SHARD_BY, (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, SHARD_BY, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix-tree and word-frequency scores of every document; a seventh of them is held out of training."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_documents(table(spark, folder, "documents"), part != 2).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def _whole_vectors(spark: SparkSession, folder: str, scale: int, offset: int = 0) -> DataFrame:
    """The embeddings as whole numbers ``x``, a stored table; vectors that are null or not finite throughout are left out."""
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    return stored(table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
                  .select("vec_id", "label", whole.alias("x")), "whole-vectors")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of every embedding, uncorrelated and with unit variance."""
    return whiten(_whole_vectors(spark, folder, 64, 1_000_000))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook entries, with its squared error and that of all embeddings with its label."""
    coded, books = compress(_whole_vectors(spark, folder, 4096), ["vec_id", "label"])
    coded = stored(coded, "vector-codes")
    by_label = small(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    numbers = ",".join(map(str, books.entries.ravel().tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good, by a network fitted to labels; a third of them is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, folder, "documents")
    network = fit_network(docs, table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
