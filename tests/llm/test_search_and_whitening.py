"""Exact search, whitening and ranked lexical search against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up import WORDS, sentence

from tickwise.llm.ball_tree import BallTree, largest_products
from tickwise.llm.lexical_search import ranked_documents, word_counts
from tickwise.llm.queries import largest_products_job, lexical_search_job, whitening_job
from tickwise.llm.whitening import Spectrum, eigenvalues_above, whiten

VECTORS = "vec_id long, vector array<long>, score string, shard string"


def plain_best(vectors, query, k):
    scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
    return [(i, -score) for score, i in scores[:k]]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    found = {i: (draw.normal(size=6) * 100).astype(int).tolist() for i in range(700)}
    found |= {i: found[0] for i in range(700, 1100)}  # a group of copies
    return found | {1100: [0] * 6}


def test_largest_products_equal_brute_force(spark, vectors):
    odd = [(2000, None), (2001, [1, None, 2, 3, 4, 5]), (None, [9] * 6), (2050, [7, 7]), (0, vectors[0])]
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in [*vectors.items(), *odd]], VECTORS)
    for sizes in ({}, {"shard_rows": 90, "query_rows": 7}):
        got = defaultdict(list)
        for r in largest_products(table, "vec_id % 50 = 0", k=5, **sizes).orderBy("query_id", "rank").collect():
            got[r.query_id].append((r.vec_id, r.score))
        assert got == {i: plain_best(vectors, i, 5) for i in vectors if i % 50 == 0}
    assert largest_products(table.limit(0), "true", k=5).count() == 0
    assert largest_products(table.where("vec_id = 1"), "true", k=5).count() == 0


def test_tree_skips_far_balls(vectors):
    ids = np.arange(20_000)
    near = np.random.default_rng(1).normal(size=(20_000, 3)) * 1000 // 1
    tree, scanned = BallTree(ids, near, 5), []
    scan = tree._scan
    tree._scan = lambda leaf, *rest: (scanned.append(leaf), scan(leaf, *rest))
    scores, found = tree.search(np.array([-1]), near[:1], np.array([-(2.0**62)]))
    assert scores[0].tolist() == sorted(near @ near[0], reverse=True)[:5] and len(scanned) < 30


def test_pivots_count_eigenvalues():
    draw = np.random.default_rng(2)
    for size in (1, 2, 5, 20):
        matrix = draw.normal(size=(size, size))
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0)  # needs pivots of two rows
        for shift in (-1.3, 0.1, 2.0):
            assert eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0], [3, 3 - 1e-9, 2, 1e-3, 1e-3, 0], [1] * 6, [4, 0, 0, 0, 0, 0], [0] * 6])
def test_tied_and_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    matrix = (turn * values) @ turn.T
    found = Spectrum((matrix + matrix.T) / 2, 6)
    assert np.allclose(found.values, [v for v in values if v > 0], rtol=0, atol=1e-13 * 9)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(found.values)), atol=1e-13)
    assert np.abs(matrix @ found.vectors - found.vectors * found.values).max(initial=0) < 1e-12


def test_whitened_vectors(spark, vectors):
    odd = [(2000, None), (2001, [1, None, 2, 3, 4, 5]), (2002, [7, 7]), (2003, []), (None, vectors[3]), (5, vectors[5])]
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in [*vectors.items(), *odd]], VECTORS).repartition(5)
    rows = whiten(table, components=4).toPandas()
    used = [*vectors.items(), *odd[-2:]]
    x = np.array([v for _, v in used])
    n, sums = len(x), x.sum(axis=0)
    assert len(rows) == 4 * n and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    assert rows["vec_id"].isna().sum() == 4 and (rows["vec_id"] == 5).sum() == 8
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in range(1, 5):
        part = rows[(rows["component"] == component) & (rows["vec_id"] != 5)].dropna(subset="vec_id").set_index("vec_id")
        want = (x - sums / n) @ axes[:, -component] / math.sqrt(values[-component])
        want = {i: w for (i, _), w in zip(used, want)}
        got = part["whitened"].to_dict()
        sign = math.copysign(1, got[0] * want[0])
        assert all(math.isclose(got[i], sign * want[i], abs_tol=1e-9) for i in got)
        assert np.allclose(part["explained"], values[-component] / values.sum())
        assert all(int(part["deviation"][i]) == int(((n * np.array(vectors[i]) - sums) ** 2).sum()) for i in got)
    assert whiten(table.limit(0)).count() == 0 and whiten(table.where("vec_id = 1")).count() == 0


def test_deviations_beyond_64_bits_are_exact(spark):
    table = spark.createDataFrame([(i, [i * 2**35, i % 2]) for i in range(4)], "vec_id long, vector array<long>")
    got = {r.vec_id: int(r.deviation) for r in whiten(table, 1).collect()}
    assert got == {i: (4 * i * 2**35 - 6 * 2**35) ** 2 + (4 * (i % 2) - 2) ** 2 for i in range(4)}


WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text):
    return Counter(WORD.findall((text or "").translate(LOWER)))


def plain_ranking(docs, items, k):
    docs = [(i, words_of(text)) for i, text in docs]
    documents, length = sum(1 for _, words in docs if words), sum(words.total() for _, words in docs)
    held = Counter(word for _, words in docs for word in words)
    ranking = {}
    for item, text in items:
        scores = []
        for i, words in docs:
            score, m = 0, 10 + 90 * words.total() * documents // length
            for word in set(words_of(text)) & set(words):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held[word] + 1)))
                score += weight * (10**9 * words[word] // (1000 * words[word] + 8 * m))
            scores += [(-score, i)] if score else []
        ranking |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return ranking


def test_words_are_folded_and_cut_like_the_pattern():
    draw, letters = random.Random(4), [chr(i) for i in range(128)] + list("éÉßİ中 \xa0🙂")
    for _ in range(300):
        text = "".join(draw.choice(letters) for _ in range(60))
        assert {word.decode(): n for word, n in word_counts(text.encode()).items()} == words_of(text)
    long = "Ab cd," * 1_500_000
    assert word_counts(long.encode()) == {b"ab": 1_500_000, b"cd": 1_500_000}


def test_ranking_equals_plain_version(docs, rows, no_docs, spark):
    items = [(i, sentence(WORDS[lang], 70 + i, 4).upper()) for i, lang in enumerate(["en", "de"] * 4)]
    items += [(50, None), (51, "..."), (52, "nowhere"), (53, "word")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranking([r[:2] for r in rows], items, 10)
    for item_bytes in (1 << 20, 60):
        got = ranked_documents(docs, table, item_bytes=item_bytes).collect()
        assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got} == want and len(got) == len(want)
    twice = ranked_documents(docs.union(docs), table).collect()  # every document counts twice
    want = plain_ranking([r[:2] for r in rows] * 2, items, 10)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in twice} == want
    assert ranked_documents(no_docs, table).count() == 0 and ranked_documents(docs, table.limit(0)).count() == 0


def test_jobs_over_a_table_folder(spark, docs, rows, tmp_path):
    draw = np.random.default_rng(8)
    vectors = {i: draw.normal(size=12).astype(np.float32).tolist() for i in range(120)}
    odd = [(200, None), (201, [float("nan")] * 12), (202, [None] * 12)]
    spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, rows[3][1][:80]), (2, rows[4][1][:40])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int).tolist() for i, v in vectors.items()}
    found = largest_products_job(spark, str(tmp_path))
    assert dict(found.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    want = {(i, rank): best for i in whole if i % 50 == 0 for rank, best in enumerate(plain_best(whole, i, 5), 1)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == want

    found = whitening_job(spark, str(tmp_path)).toPandas()
    x = np.array([np.floor(1024 * np.array(v, dtype=np.float32).astype(float)) + 100_000 for v in vectors.values()]).astype(int)
    exact = ((120 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 120 * 8 and all(exact[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-4

    found = lexical_search_job(spark, str(tmp_path)).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == plain_ranking([r[:2] for r in rows], items, 10)
    assert found[0].asDict().keys() == {"item_id", "rank", "doc_id", "score"}
