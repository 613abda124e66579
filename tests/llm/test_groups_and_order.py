"""Near duplicates, shards, chat formatting, URL filter and language model."""

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cellmeter.llm import chat_format, url_filter
from cellmeter.llm.components import connected_components
from cellmeter.llm.hilbert_shards import assign_shards, hilbert_index
from cellmeter.llm.simhash_dedup import linked, near_duplicates
from cellmeter.llm.suffix_tree_lm import count_runs, fit_tree, score, score_documents
from tests.llm.conftest import TEXTS, split_words


def fingerprint(text):
    w = split_words(text)
    runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    root = {n: n for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if near(a, b) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_near_duplicate_groups_match_all_pairs(spark, none):
    base = [f"t{i}" for i in range(300)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 15)]  # made-up near copies
    texts = TEXTS + near + near[:3] + [" ".join(base)]
    codes = [fingerprint(t) for t in texts]
    want = groups(range(len(texts)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in near_duplicates(docs, shard_codes=8).collect():
        assert row.code % 2**64 == codes[row.doc_id] and row.component_id == want[row.doc_id]
    assert near_duplicates(none).count() == 0


def test_tree_search_finds_every_link():
    numbers = np.random.default_rng(3)
    codes = numbers.integers(-2**62, 2**62, 1500)
    codes = np.unique(np.concatenate([codes, codes[:500] ^ (1 << numbers.integers(0, 60, 500)), codes[:1] ^ (1 << np.arange(60))]))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    root = np.arange(len(codes))
    while (new := np.where(near, root[None, :], len(codes)).min(axis=1)).tolist() != root.tolist():
        root = new
    assert (linked(codes, np.ones(len(codes), bool), 2) == root).all()


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_hilbert_neighbours_are_one_step_apart(spark):
    for dimensions, bits in ((2, 3), (3, 2), (2, 1)):
        cells = [(list(c),) for c in itertools.product(range(1 << bits), repeat=dimensions)]
        table = spark.createDataFrame(cells, "c array<int>").select("c", hilbert_index(F.col("c"), dimensions, bits).alias("i"))
        path = [r.c for r in sorted(table.collect(), key=lambda r: r.i)]
        assert sorted(r.i for r in table.collect()) == list(range(len(cells)))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_slots_gapless(docs, none):
    rows = assign_shards(docs.union(docs), ["source", "n_chars"], 4, group_rows=5).collect()
    slots = Counter((r.shard, r.slot) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(rows) == 2 * len(TEXTS)
    assert slots == Counter((s, i) for s, n in sizes.items() for i in range(n))
    assert assign_shards(none, ["source"], 4).count() == 0


def test_chat_texts_come_back_whole(spark):
    # Made-up turns, some of which contain turn marks and escapes.
    rows = [(1, 1, "assistant", "a\\b <|end|>\n<\\|x|> \\\\ [INST"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, None, None, "x"),
            (2, 0, "assistant", None), (2, 0, "assistant", None), (3, 5, "<|user|>", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1))
    formatted = chat_format.format_turns(chat_format.canonical_turns(turns))
    for row in formatted.collect():
        inside = row.formatted.removesuffix("<|end|>\n")[2:]
        assert inside.count("|>") == 1 and "<|" not in inside and "[INST]" not in inside
    found = {r.conv_id: r for r in chat_format.summarise(formatted).collect()}
    for conv in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(learned)
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.summarise(chat_format.format_turns(chat_format.canonical_turns(turns.where("false")))).count() == 0


def test_one_table_may_mix_layouts(spark):
    # Made-up records, as a reader of mixed JSON files returns them.
    said = [("user", "hi"), ("assistant", "yo")]
    records = spark.createDataFrame(
        [(1, said, None, None), (2, None, "p", "c"), (3, None, "p", None), (4, said, None, "c"), (5, None, None, None)],
        "conv_id long, messages array<struct<role:string,content:string>>, prompt string, completion string")
    got = sorted(((*r,) for r in chat_format.canonical_turns(records).collect()), key=lambda r: r[:2])
    turns = [(0, "user", "hi"), (1, "assistant", "yo")]
    assert got == [(conv, *turn) for conv, own in [
        (1, turns), (2, [(0, "user", "p"), (1, "assistant", "c")]), (3, [(0, "user", "p"), (1, "assistant", None)]), (4, turns)]
        for turn in own]


def test_records_with_null_fields_keep_their_layout(spark):
    # Made-up records.
    records = spark.createDataFrame([(1, "i", "x", "o"), (2, "i", None, None), (3, None, None, "o"), (4, None, None, None)],
                                    "conv_id long, instruction string, input string, output string")
    got = {(r.conv_id, r.role): r.text for r in chat_format.canonical_turns(records).collect()}
    assert got == {(1, "user"): "i\n\nx", (1, "assistant"): "o", (2, "user"): "i", (2, "assistant"): None,
                   (3, "user"): "", (3, "assistant"): "o"}


def test_tables_without_a_known_layout_are_refused(spark):
    records = spark.range(1).withColumnRenamed("id", "conv_id")
    with pytest.raises(ValueError):
        chat_format.canonical_turns(records.select("conv_id"))


def test_listed_domains_are_matched_exactly(spark):
    hosts = [f"h{i}.example.com" for i in range(3000)]
    urls = [(i, f"https://www.{host}/p") for i, host in enumerate(hosts)] + [(-1, None), (-2, "no url"), (-3, "x://H1.example.com/ok/1?a")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    listed = spark.createDataFrame([(h,) for h in hosts[::7]] + [("h1.example.com",)], "name string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, [("allow", "example.com", "/ok/")], listed).collect()}
    assert {i for i, r in found.items() if r.verdict == "block"} == set(range(0, 3000, 7)) | {1}
    assert found[-1][1:] == ("", "", None, "allow") and found[-3][1:] == ("h1.example.com", "/ok/1", "example.com/ok/", "allow")
    assert url_filter.judge_urls(pages.where("false"), [], listed).count() == 0


def test_language_model_learns_and_word_scores_are_exact(spark, docs, none):
    syllables = [a + b for a in "kmrst" for b in ("a", "en", "i", "ol")]
    numbers = np.random.default_rng(5)
    made = [(i, " ".join("".join(numbers.choice(syllables, 3)) for _ in range(200))) for i in range(100, 160)]
    held = [i for i, _ in made if i % 7 == 2]
    made += [(i + 700, "".join(numbers.permutation(list(text)))) for i, text in made if i in held]  # same letters, no order
    texts = spark.createDataFrame(made, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = {r.doc_id: r for r in score_documents(texts, F.col("doc_id") % 7 != 2).collect()}
    tokens = {r.doc_id: split_words(r.text) + [None] for r in texts.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 7 != 2 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        want = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert found[i].base_score == pytest.approx(want)
    assert all(found[i].score > 0.8 * found[i + 700].score for i in held)
    assert score_documents(none, F.lit(True)).count() == 0


def test_contexts_stay_in_the_tree_as_the_corpus_grows(spark):
    rare = spark.range(50).select(F.lit("qx" * 20).alias("text"))
    runs = count_runs(rare).unionByName(spark.createDataFrame([(0x616161616161, 10**9)], "run long, n long"))
    kept = {r.context for r in fit_tree(runs).select("context").collect()}
    assert (1 << 8 | ord("q")) in kept


def test_a_tree_too_large_to_broadcast_gives_the_same_scores(docs):
    texts = docs.select(F.col("doc_id").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    tree = fit_tree(count_runs(texts.where("row % 3 > 0")))
    whole, joined = ({r.row: r.score for r in score(texts, tree, tree_rows=n).collect()} for n in (10**6, 50))
    assert len(joined) == docs.count() and joined == pytest.approx(whole)


def test_rows_with_repeated_or_null_ids_are_scored_by_themselves(spark):
    rows = [(1, "a b c"), (1, "a b"), (None, "a"), (None, None)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 2), (1, 3), (1, 4)]
    assert len({r.score for r in found}) == 4
