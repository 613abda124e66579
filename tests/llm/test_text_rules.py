"""Quality rules, license scan and decontamination against plain Python."""

import math
import re
import statistics
import struct
from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from cellmeter.llm.decontaminate import find_passages
from cellmeter.llm.license_scan import NOTICES, PHRASES, known_phrases, scan_licenses
from cellmeter.llm.quality import DEVIATIONS, MIN_SCORE, bucket_weights, quality_rules, score_limit, trusted_documents
from cellmeter.llm.tables import stored
from tests.llm.conftest import TEXTS, alphanumeric, split_words


def repeated(words, width=8):
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    count = Counter(windows)
    return len({j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + width)})


def test_fixed_quality_checks(spark, docs, none):
    labels = spark.createDataFrame([(14, 1, 0), (16, 1, None), (5, 0, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.judged for r in quality_rules(docs, trusted_documents(labels)).collect()}
    for i, text in enumerate(TEXTS):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        got = found[i]
        assert (got.n_words, got.n_repeat_words) == (len(words), repeated(words)), text
        assert got.word_chars == sum(map(len, words)) and got.n_dup_lines == len(lines) - len(set(lines))
        assert got.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert got.base_failed == (len(words) < 20 or 100 * repeated(words) > 30 * len(words))
    assert quality_rules(none, trusted_documents(labels)).count() == 0


def test_every_good_label_counts(spark):
    labels = spark.range(60_000).selectExpr("id AS doc_id", "int(id % 2) AS quality", "int(null) AS toxic")
    assert trusted_documents(labels).count() == 30_000


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    draw = Random(1)
    good = [(i, " ".join(f"good{draw.randrange(20)}" for _ in range(200))) for i in range(1, 40)]
    bad = [(i, " ".join(f"junk{draw.randrange(20)}" for _ in range(200))) for i in range(40, 45)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    trusted = spark.range(1, 20).withColumnRenamed("id", "doc_id")
    scores = {r.doc_id: r.judged.score for r in quality_rules(docs, trusted, buckets=1024).collect()}
    assert min(scores[i] for i, _ in good) > max(scores[i] for i, _ in bad)
    untrained = quality_rules(docs, trusted.where("false")).collect()
    assert {r.judged.score for r in untrained} == {0.0}


def test_learning_shuffles_no_texts(spark, capsys):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('word ', id, ' of a text') AS text")
    trusted = spark.range(0, 50, 2).withColumnRenamed("id", "doc_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more trusted documents than can be broadcast
    try:
        docs = stored(docs, "texts")
        weights = bucket_weights(docs, trusted)
        limit = score_limit(docs, trusted, stored(weights, "weights"))
        for learned in (weights, limit):
            learned.explain("formatted")
            steps = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
            assert len(steps) > 1 and not any("text#" in step for step in steps)
            assert learned.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_exact_phrases_and_loose_notices(spark, none):
    notice = NOTICES["bsd"][0].split()
    texts = ["Under the MIT license, under the MIT LICENSE", "Apache License, Version 2.0; CC-BY-NC 4.0", "under the mit",
             " ".join(notice), " ".join(notice[:9] + ["really"] + notice[9:]), " ".join(notice[:8]), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs, known_phrases(spark)).collect()}
    for i, text in enumerate(texts):
        words = alphanumeric(text)
        want = sorted((at, label) for label, phrases in PHRASES.items() for phrase in phrases
                      for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split())
        assert [(p.start, p.label) for p in found[i].places if p.exact] == want
        assert found[i].n_words == len(words)
    assert ["bsd" in {p.label for p in found[i].places} for i in (3, 4, 5)] == [True, True, False]
    assert scan_licenses(none, known_phrases(spark)).count() == 0


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_passages_match_brute_force(spark, docs, none, broadcast_rows):
    items = [(1, TEXTS[14]), (2, "the lazy dog"), (3, None), (4, "One"), (5, "..."), (6, TEXTS[14]),
             (7, "unseen words that no document of this small corpus has in a row at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = alphanumeric(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in find_passages(docs.unionByName(docs), table, broadcast_rows=broadcast_rows).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, own = alphanumeric(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    own |= names
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(own)), text
    assert find_passages(none, table).count() == 0
    assert not any(r.contaminated for r in find_passages(docs, table.where("false"), broadcast_rows=broadcast_rows).collect())
    nameless = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert find_passages(nameless, table, broadcast_rows=broadcast_rows).first().n_hit > 0


def test_large_benchmarks_do_not_shuffle_texts(spark, docs, monkeypatch):
    table = spark.createDataFrame([(1, TEXTS[14])], "item_id long, text string")
    plan = find_passages(docs, table, broadcast_rows=0)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any(" w#" in line for line in shuffled)


def plain_scores(texts, trusted, buckets):
    """The mean log ratio of each text, from the definition; a text counts once in either distribution."""
    def hashed(*parts):
        seed = 42
        for part in parts:
            data = part.encode() if isinstance(part, str) else struct.pack("<Q", part)
            seed = xxhash.xxh64_intdigest(data, seed)
        return seed

    def grams(text):
        words = [hashed(w) for w in split_words_as_written(text)]
        return [(h - (h >> 63 << 64)) % buckets for h in words + [hashed(a, b) for a, b in zip(words, words[1:])]]

    corpus, target = (Counter(g for text in set(group) for g in grams(text)) for group in (texts, [texts[i] for i in trusted]))
    n, m = sum(corpus.values()), sum(target.values())
    ratio = {g: math.log((target[g] * n / corpus[g] + buckets) / (m + buckets)) for g in corpus}
    return [sum(ratio[g] for g in grams(t)) / max(len(grams(t)), 1) for t in texts]


def split_words_as_written(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_scores_and_limit_match_their_definition(spark):
    pick = Random(4)
    plain, noise = [f"w{i}" for i in range(60)], [f"#x{i}" for i in range(40)]
    texts = [" ".join(pick.choices(noise if i % 6 == 5 else plain, k=pick.randint(20, 60))) for i in range(90)]
    texts += [texts[0]] * 60 + [texts[1]] * 3  # one text makes up a third of all rows
    trusted = [i for i in range(80) if i % 6 != 5 and i > 1] + [150, 151]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in trusted], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r.judged for r in quality_rules(docs, trusted_documents(labels), 256).collect()}
    expected = plain_scores(texts, trusted, 256)
    assert all(abs(rows[i].score - score) < 1e-5 for i, score in enumerate(expected))
    known = [expected[i] for i in trusted]
    limit = min(MIN_SCORE, statistics.fmean(known) - DEVIATIONS * statistics.pstdev(known))
    assert [rows[i].kept for i in range(len(texts))] == [
        not rows[i].base_failed and score >= limit for i, score in enumerate(expected)]
    assert rows[100].kept and not rows[5].kept


def test_good_text_that_is_common_is_kept(spark):
    pick = Random(9)
    texts = [" ".join(pick.choices([f"w{j}" for j in range(300)], k=80)) for _ in range(60)]
    common = " ".join(f"c{i}" for i in range(80))  # shares no word with the trusted documents
    docs = spark.createDataFrame(list(enumerate(texts + [common] * 30)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    once = quality_rules(docs.where("doc_id <= 60"), trusted_documents(labels)).where("doc_id = 60").first().judged
    many = quality_rules(docs, trusted_documents(labels)).where("doc_id >= 60").select("judged.score").distinct().collect()
    assert len(many) == 1 and abs(many[0].score - once.score) < 1e-4
