"""The registered queries and pipeline stages on small tables made up for the test."""

import pytest
from pyspark.sql import functions as F

from cellmeter.llm import queries
from tests.llm.conftest import TEXTS

pipeline = pytest.importorskip("corpus_pipeline")

PASSAGE = "seven calm sailors counted every silver lantern along the quiet northern harbour wall before dawn"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    plain = [f"{' '.join(f'word{(i * 7 + j * j) % 83}' for j in range(60))} end{i}" for i in range(12)]
    texts = [*plain, plain[0], plain[3] + " x", f"{plain[5]} {PASSAGE} {plain[6]}", "too short", None, *TEXTS]
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    urls = ["https://a.example.org/es/x", "http://example.org/en/12?q", "https://shop.example.org/en/2", "http://x.com/fr/",
            "http://X.com/de/1", "http://x.com/it", "no url", None, "https://casino.net/", "http://quiet.net#a"]
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, "user", "a\nb")]
    for name, data, schema in [
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(4, PASSAGE), (5, None)], "item_id long, text string"),
            ("pages", [(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string"),
            ("conversations", turns, "conv_id long, turn int, role string, text string")]:
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = queries.table(spark, folder, "documents")
    kept = []
    for name, stage in pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        path = f"{folder}/after-{name.replace(' ', '-')}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.collect()})
    good, single, clean = kept
    assert set(range(15)) <= good and not {15, 16} & good  # short and null texts go
    assert set(range(12)) <= single and 12 not in single  # the first of two equal texts stays
    assert single - clean == {14}
    tokens = pipeline.to_tokens(spark, docs, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in tokens.collect()} == texts


def test_one_of_several_rows_with_one_id_stays(spark, folder):
    docs = queries.table(spark, folder, "documents").where("doc_id < 3 or doc_id = 14")
    for repeated in (docs.unionByName(docs), docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long"))):
        once = pipeline.drop_near_duplicates(spark, repeated, folder)
        assert sorted(r.text for r in once.collect()) == sorted(r.text for r in docs.collect())
        assert pipeline.drop_contaminated(spark, repeated, folder).count() == 6


def test_url_rules(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert found[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("shop.example.org", "/en/2", "org/", "allow")
    assert found[3] == ("x.com", "/fr/", "com/fr/", "allow") and found[4] == ("x.com", "/de/1", "com/de/", "block")
    assert found[5] == ("x.com", "/it", None, "allow") and found[6] == found[7] == ("", "", None, "allow")
    assert found[8] == ("casino.net", "/", None, "block") and found[9] == ("quiet.net", "", None, "allow")


@pytest.mark.parametrize("query, columns", [
    (queries.token_files, "doc_id start n_tokens ids_crc32"),
    (queries.simhash_groups, "doc_id fingerprint component_id"),
    (queries.bpe_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
    (queries.document_quality, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    (queries.document_licenses, "doc_id n_words n_base first_word last_word base_labels labels score"),
    (queries.hilbert_shards, "doc_id size text_crc32 law shard slot grown_shard"),
    (queries.language_model_scores, "doc_id held_out n_tokens n_known train_tokens base_score score"),
    (queries.benchmark_passages, "doc_id n_words n_hit n_items items_sha256 contaminated"),
    (queries.quality_scores, "doc_id held_out score predicted"),
])
def test_queries_give_a_row_per_document(spark, folder, query, columns):
    result = query(spark, folder)
    assert result.columns[:len(columns.split())] == columns.split()
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert sorted(ids) == list(range(queries.table(spark, folder, "documents").count()))
