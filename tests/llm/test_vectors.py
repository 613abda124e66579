"""Whitening and vector codes against plain numpy, and the classifier on texts it has not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import queries
from cellmeter.llm.byte_cnn import CHUNK, Network, fit_network, score_quality
from cellmeter.llm.vector_codes import compress, nearest, transformed, walsh_hadamard
from cellmeter.llm.whitening import fit_whitening, whiten


def vectors(spark, rows, ids=None):
    ids = range(len(rows)) if ids is None else ids
    return spark.createDataFrame([(i, [int(v) for v in row], "x") for i, row in zip(ids, rows)],
                                 "vec_id long, x array<long>, whitened string")


def test_whitening_matches_eigenvectors(spark):
    rows = np.random.default_rng(3).normal(0, 9, (90, 6)) @ np.diag([1, 2, 3, 5, 8, 13])
    rows = np.vstack([rows, rows[:1].repeat(40, axis=0)]).astype(int) + 1_000_000  # one vector is very common
    found = whiten(vectors(spark, rows), 4).orderBy("vec_id", "component").toPandas()
    n, centred = len(rows), rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(n, 4)), np.abs(expected), atol=1e-9)
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-10
    assert (found.deviation.to_numpy()[::4] == ((n * rows - rows.sum(axis=0)) ** 2).sum(axis=1)).all()


def test_whitening_leaves_out_components_without_variance(spark):
    few = [[1, 2, 3, 0], [4, 5, 6, 0], [7, 9, 9, 0]]
    found = whiten(vectors(spark, few, [None, 5, 5])).toPandas()
    assert sorted(found.component) == [1, 1, 1, 2, 2, 2] and found.identity_error.max() < 1e-6
    assert whiten(vectors(spark, [[3, 3]] * 4)).count() == 0
    assert whiten(vectors(spark, [])).count() == 0
    mixed = whiten(vectors(spark, [[1, 0], [0, 1], [5, 5], [1, 2, 3]])).select("vec_id").distinct()
    assert sorted(r.vec_id for r in mixed.collect()) == [0, 1, 2]


def test_whitening_removes_the_shift_for_nearly_dependent_dimensions(spark):
    base = np.random.default_rng(5).integers(-10**6, 10**6, (200, 1))
    rows = np.hstack([base, base + np.random.default_rng(6).integers(0, 3, (200, 1))])
    fit = fit_whitening(vectors(spark, rows), 2)
    assert np.allclose(fit.explained.sum(), 1) and len(fit.explained) == 2
    centred = rows - rows.mean(axis=0)
    assert np.allclose(np.cov((centred @ fit.turn).T, bias=True), np.eye(2), atol=1e-6)


def test_transform_keeps_distances_and_orders_patterns():
    signs = walsh_hadamard(5)
    assert signs.shape == (8, 8) and (signs @ signs.T == 8 * np.eye(8)).all()
    assert [int((np.diff(row) != 0).sum()) for row in signs] == list(range(8))


def test_nearest_entry_is_exact_and_ties_go_to_the_lower_one():
    random_numbers = np.random.default_rng(1)
    rows, book = random_numbers.integers(-4, 5, (500, 5)), random_numbers.integers(-4, 5, (9, 5))
    signs = walsh_hadamard(5)
    entry, spent = nearest(transformed(rows, signs), transformed(book, signs))
    distances = ((rows[:, None] - book) ** 2).sum(axis=2)
    assert (entry == distances.argmin(axis=1)).all() and (spent == 8 * distances.min(axis=1)).all()


def plain_codes(rows, ids, parts, entries, rounds):
    pieces = rows.reshape(len(rows), parts, -1)
    books = pieces[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((pieces[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if last:
            return codes, distances.min(axis=2).sum(axis=1), books
        for i in range(parts):
            for k in range(books.shape[1]):
                if (codes[:, i] == k).any():
                    books[i, k] = pieces[codes[:, i] == k, i].sum(axis=0) // (codes[:, i] == k).sum()


@pytest.mark.parametrize("count", [3, 120])
def test_codes_match_plain_rounds(spark, count):
    random_numbers = np.random.default_rng(count)
    rows = random_numbers.integers(-9, 9, (count, 12))
    rows[count // 2:count // 2 + count // 3] = rows[0]  # one vector is very common
    ids = random_numbers.permutation(count)
    coded, books = compress(vectors(spark, rows, ids.tolist()), ["vec_id", "whitened"], parts=4, entries=5, rounds=3)
    codes, errors, entries = plain_codes(rows, ids, 4, 5, 3)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {
        int(i): (c.tolist(), int(e)) for i, c, e in zip(ids, codes, errors)}
    assert (books.entries == entries).all() and coded.columns == ["vec_id", "whitened", "codes", "error"]


def test_codes_without_vectors_or_with_unequal_parts(spark):
    assert compress(vectors(spark, []), ["vec_id"])[0].count() == 0
    with pytest.raises(ValueError):
        compress(vectors(spark, [[1, 2, 3]]), ["vec_id"], parts=2)


def test_embedding_queries_skip_unusable_vectors(spark, tmp_path):
    random_numbers = np.random.default_rng(2)
    rows = [(i, random_numbers.normal(size=16).tolist(), i % 3 or None) for i in range(60)]
    odd = [(60, None, 1), (61, [None] + [0.5] * 15, 1), (62, [float("nan")] * 16, 1), (63, [float("-inf")] * 16, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    white = queries.whitened_embeddings(spark, str(tmp_path))
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert (white.count(), white.first().n) == (60 * 16, 60)
    codes = queries.embedding_codes(spark, str(tmp_path)).toPandas()
    assert list(codes.columns) == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(codes.vec_id) == list(range(60)) and codes.code.str.fullmatch(r"(0[0-9a-f]){8}").all()
    assert (codes.groupby(codes.vec_id % 3).error.sum() == codes.groupby(codes.vec_id % 3).label_error.first()).all()


def made_up_texts(count, seed):
    """Plain sentences, and rows of shouted words or of one word, as scraped pages have them; made up for the test."""
    pick = random.Random(seed)
    words = ["river", "stone", "evening", "of", "the", "and", "walked", "slowly", "bridge", "under", "light", "a"]
    for i in range(count):
        text = [pick.choice(words) for _ in range(pick.randint(30, 300))]
        good = i % 3 > 0
        if not good:
            text = [w.upper() + "!!" for w in text] if i % 2 else [text[0]] * len(text)
        yield i, (" ".join(text).capitalize() + ".") if good else " ".join(text), int(good)


def test_classifier_knows_unseen_texts(spark):
    rows = list(made_up_texts(300, 1))
    docs = spark.createDataFrame([(i, text, "s") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 5] + [(None, 1), (7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_network(docs, labels)).collect()}
    unseen = [(scores[i] >= 0.5) == bool(good) for i, _, good in rows if i % 5 == 0]
    assert sum(unseen) >= 0.95 * len(unseen)


def test_classifier_sees_the_whole_text():
    network = Network.fresh(spread=1.0)
    network.out[:] = np.abs(network.out)
    score = network.scorer()
    plain = b"plain words " * 400
    for at in (0, CHUNK - 2, 2000, len(plain) - 6):
        assert score([plain[:at] + b"\xff\xfe\xfd\xfc\xfb\xfa" + plain[at + 6:]]) != score([plain])
    one_by_one = np.concatenate([score([t]) for t in (b"", b"x", plain)])
    assert np.allclose(score([b"", b"x", plain]), one_by_one)


def test_classifier_gradient():
    texts, good = [b"some text here", b"x" * 700], np.array([1.0, 0.0])
    network = Network.fresh()

    def loss():
        p = network.scorer()(texts)
        return -np.log(np.where(good == 1, p, 1 - p)).mean()

    for array, gradient in zip(vars(network).values(), network.learn(texts, good, np.ones(2))):
        i = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        step = 0.01 * np.eye(1, array.size, np.ravel_multi_index(i, array.shape), dtype=np.float32).reshape(array.shape)
        array += step
        up = loss()
        array -= 2 * step
        assert np.isclose((up - loss()) / 0.02, gradient[i], rtol=0.1, atol=1e-4)
        array += step


def test_classifier_without_labels_or_texts(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = score_quality(docs, fit_network(docs, labels))
    assert scores.count() == docs.count() and scores.where(F.abs(F.col("score") - 0.5) > 1e-6).isEmpty()
    one_class = fit_network(docs, spark.createDataFrame([(3, 1), (4, 1)], "doc_id long, quality int"))
    assert score_quality(docs, one_class).where("score < 0.9").isEmpty()
    assert score_quality(none, one_class).count() == 0
