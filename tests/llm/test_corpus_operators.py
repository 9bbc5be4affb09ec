"""Operators over whole tables: round trips and brute-force versions on small documents."""

import math
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.language_model import PRIOR_WORDS, score_texts
from tickwise.llm.packing import Mixture, pack_documents
from tickwise.llm.sharding import shard_by_bytes
from tickwise.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicates
from tickwise.llm.components import connected_components
from tickwise.llm.token_store import ids_crc32, read_tokens, write_tokens
from tickwise.llm.tokens import encoder, tokenizer_path
from tickwise.llm.vector_search import nearest_neighbours


def library_ids(name, rows, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [end] for r in rows}


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_every_token_of_a_mixture_has_its_own_place():
    draw = random.Random(3)
    for _ in range(200):
        totals = {f"s{i}": draw.choice([0, 1, 40, 900]) for i in range(draw.randint(1, 5))}
        weights = draw.choice([None, {s: draw.choice([0, 0.3, 2]) for s in totals}])
        mixture, places = Mixture(totals, weights, draw.choice([7, 100]), draw.choice([1, 1, 5, 30])), []
        for source, total in totals.items():
            for start in range(0, total, 33):
                for _, place, length in mixture.runs(source, start, min(33, total - start)):
                    places += range(place, place + length)
        assert sorted(places) == list(range(sum(totals.values())))


def test_windows_keep_the_target_mixture():
    mixture = Mixture({"a": 10_000, "b": 10_000}, {"a": 3, "b": 1}, 100)
    first = [place for _, place, length in mixture.runs("a", 0, 7500) for place in range(place, place + length)]
    assert all(sum(p // 100 == window for p in first) == 75 for window in range(100))


def test_small_source_stays_together():
    mixture = Mixture({"large": 50_000_000, "small": 500, "middle": 100_000}, None, 131_072, run=2048)
    assert len(list(mixture.runs("small", 0, 500))) == 1 and len(list(mixture.runs("middle", 0, 100_000))) <= 50
    places = [place for _, place, _ in mixture.runs("middle", 0, 100_000)]
    assert places[0] < 3_000_000 and places[-1] > 48_000_000  # spread evenly all the same


def test_packed_pieces_hold_every_id_once(docs, rows, no_docs):
    want, pieces = library_ids("byte_bpe_50k.json", rows, 1), defaultdict(list)
    places = defaultdict(list)
    for r in pack_documents(docs, sequence_tokens=256, window_sequences=4).collect():
        assert r.ids_crc32 == crc(want[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id] += range(r.start, r.start + r.length)
        places[r.sequence_id] += range(r.offset, r.offset + r.length)
    assert {doc: sorted(p) for doc, p in pieces.items()} == {doc: list(range(len(ids))) for doc, ids in want.items()}
    assert all(sorted(p) == list(range(256 if s < max(places) else len(p))) for s, p in places.items())
    assert pack_documents(no_docs).count() == 0


def test_ids_equal_the_library_for_odd_texts():
    draw, parts = random.Random(7), "hello World İ İST .. , . !? 's don't é \u0307 12 4 🙂 中文 ड़ \ufb1f \ufb1f. ß Ω ; ΐ, ² \x1c".split(" ")
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u2028"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        want = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
        for text, ids, whole in zip(texts, encoder(tokenizer_path(name)).encode(pa.array(texts)), want):
            assert ids.tolist() == whole.ids, text


def test_token_files_round_trip(spark, docs, rows):
    path, want = tempfile.mkdtemp(prefix="tokens-") + "/t", library_ids("word_bpe_49k.json", rows, 2)
    write_tokens(docs, path)
    start = 0
    for r in read_tokens(spark, path).withColumn("crc", ids_crc32("ids")).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, list(r.ids), r.crc) == (start, len(want[r.doc_id]), want[r.doc_id], crc(want[r.doc_id]))
        start += r.n_tokens
    assert start == sum(map(len, want.values()))
    assert [r.doc_id for r in read_tokens(spark, path, [5, 999]).collect()] == [5]


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, no_docs):
    plain = docs.where("doc_id < 200")
    got = shard_by_bytes(plain, 4).collect()
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)
    assert len({r.shard for r in got if r.doc_id in (0, 100, 101)}) == 1
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    copies = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    assert all(abs(r["count"] - 100) <= 2 for r in shard_by_bytes(copies, 4).groupBy("shard").count().collect())
    assert shard_by_bytes(no_docs).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs, rows, no_docs):
    base = rows[6][1].split()
    changed = [(300 + i, " ".join([*base[:i], "other", *base[i + 1 :]])) for i in range(0, 60, 3)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(changed, "doc_id long, text string"))
    prints = {i: plain_fingerprint(t) for i, t in [r[:2] for r in rows] + changed}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    got = near_duplicates(table).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == ["doc_id", *[c for c in docs.columns if c != "doc_id"]] and not {100, 101} & {r.doc_id for r in kept.collect()}
    assert near_duplicates(no_docs).count() == 0


def test_links_and_components_of_chains(spark):
    chain = [(1 << n) - 1 for n in range(40)]  # neighbours differ in one bit
    frame = spark.createDataFrame([(x,) for x in chain + [0b111 << 50]], "f long")
    for bits in (1, 2):
        parts = connected_components(fingerprint_links(frame, bits)).collect()
        assert {r.node for r in parts} == set(chain) and len({r.component for r in parts}) == 1
    assert fingerprint_links(frame, 0).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}  # ties
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0] * 7 + [float("nan")]), (903, [1.0] * 7 + [None]), (904, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, "vec_id % 20 = 0", k=5, block_rows=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = {i: np.array(v, dtype=np.float32).astype(float) for i, v in vectors.items()}
    for query in (i for i in vectors if i % 20 == 0):
        scores = sorted((-float((exact[query] * v).sum()), i) for i, v in exact.items() if i != query)[:5]
        assert [i for i, _ in got.pop(query)] == [i for _, i in scores]
    assert not got and nearest_neighbours(table.limit(0), "true").count() == 0


def test_language_model_equals_its_formula(docs, rows, no_docs):
    learnt = lambda i: i % 3 > 0
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), "end"] for r in rows}
    words, pairs, after = Counter(), Counter(), Counter()
    for text in (t for i, t in tokens.items() if learnt(i)):
        words.update(text)
        pairs.update(zip(["start", *text], text))
        after.update(["start", *text[:-1]])
    total, distinct = sum(words.values()), len(words)
    for r in score_texts(docs, F.col("doc_id") % 3 > 0).collect():
        text = tokens[r.doc_id]
        alone = [(words[w] + 1) / (total + distinct + 1) for w in text]
        model = [
            (pairs[a, b] + PRIOR_WORDS * p) / (after[a] + PRIOR_WORDS) for a, b, p in zip(["start", *text], text, alone)
        ]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(w in words for w in text), total)
        assert math.isclose(r.base_score, sum(map(math.log10, alone)), rel_tol=1e-9)
        assert math.isclose(r.score, sum(map(math.log10, model)), rel_tol=1e-9)
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_texts_are_encoded_a_few_megabytes_at_a_time():
    import pyarrow as pa

    from tickwise.llm.tokens import small_batches

    texts = ["a" * 100_000] * 100 + [None, "b" * 5_000_000, ""]
    parts = list(small_batches(iter([pa.RecordBatch.from_pydict({"text": texts})]), "text"))
    assert [text for part in parts for text in part.column("text").to_pylist()] == texts
    sizes = [[len(text or "") for text in part.column("text").to_pylist()] for part in parts]
    assert all(sum(own) - max(own) < 3_000_000 for own in sizes)
