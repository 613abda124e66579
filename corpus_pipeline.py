"""From raw documents to token ids: quality rules, near-duplicate removal, benchmark
decontamination, then byte-level BPE.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the tables ``labels`` and ``benchmark``. ``run`` writes every stage's
result as a Parquet table in the cluster's shared folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import byte_bpe
from cellmeter.llm.decontaminate import find_passages
from cellmeter.llm.quality import quality_rules, trusted_documents
from cellmeter.llm.queries import table, tokenizer_path
from cellmeter.llm.simhash_dedup import near_duplicates
from cellmeter.llm.tables import stored
from cellmeter.llm.text import small


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``row`` that no two rows share: their ``doc_id``, or, if some ids are null or repeated,
    a number, for which the documents are stored once more."""
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if shared.isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _without(rows: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``rows`` without the listed ``row`` values; texts are shuffled only if the list is long."""
    return rows.join(small(stored(dropped.select(F.col("doc_id").alias("row")).distinct(), name)), "row", "left_anti").drop("row")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    judged = quality_rules(docs, trusted_documents(table(spark, folder, "labels")))
    return judged.where("judged.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id, or the first row if ids repeat."""
    rows = _keyed(docs)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    return _without(rows, found.where("doc_id != component_id"), "near-duplicates").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows = _keyed(docs)
    found = find_passages(rows.select(F.col("row").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return _without(rows, found.where("contaminated"), "contaminated").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, text)``: each document's token ids and the text that they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
