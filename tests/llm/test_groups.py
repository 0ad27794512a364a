"""SimHash groups, vector groups and nearest neighbours against brute force on small rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from devicelens.llm import embedding_dedup, nearest_neighbours, packing, simhash
from devicelens.llm.common import connected_components, hash_part


def components(linked: np.ndarray) -> np.ndarray:
    """Smallest position reachable in a symmetric matrix of links."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels, len(labels)).min(1, initial=len(labels)))
        if (new == labels).all():
            return labels
        labels = new


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_connected_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["root"] for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("depth,flips", [(0, 3), (5, 3), (8, 2)])
def test_trie_join_finds_every_close_pair(depth, flips):
    rng = np.random.default_rng(depth)
    base = rng.integers(0, 1 << 63, 600, dtype=np.uint64) >> np.uint64(depth)
    near = base.copy()
    for _ in range(flips):
        near ^= np.uint64(1) << rng.integers(0, 64 - depth, 600, dtype=np.uint64)
    values = np.unique(np.concatenate([base, near]))
    want = {(a, b) for a, b in zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= flips))}
    assert {(a, b) for x, y in simhash.linked(values, values, depth, 0, flips) for a, b in zip(x, y)} == want


@pytest.mark.parametrize("subtree", [16_384, 40])
def test_dealt_subtrees_link_like_all_pairs(spark, subtree):
    """Small subtrees force prefixes, heavy ones also blocks."""
    rng = np.random.default_rng(1)
    crowd = np.uint64(0xABCDEF0123456789) ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)) \
        ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    values = np.unique(np.concatenate([crowd, rng.integers(0, 1 << 63, 500, dtype=np.uint64)]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(frame, 3, subtree)
    got = {r["node"]: r["root"] for r in connected_components(spark, links).collect()}
    signed = np.sort(values.view(np.int64))
    want = components(np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)) <= 3)
    assert [got.get(int(v), int(v)) for v in signed] == signed[want].tolist()


def odd_documents(spark):
    word = lambda seed, n: " ".join(f"w{(seed * 31 + i * i) % 997}" for i in range(n))
    rows = [(5, word(1, 80)), (3, word(1, 80).upper()), (9, word(1, 80) + " tail"), (2, None), (8, ""), (1, " \n\t"),
            (4, "one two"), (4, "one two"), (None, word(2, 50)), (11, word(3, 30_000)), (12, word(3, 30_000) + " end")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string"), rows


def test_near_duplicates_match_all_pairs_and_keep_odd_rows(spark):
    docs, rows = odd_documents(spark)
    got = simhash.near_duplicates(docs).collect()
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    groups = components(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    want = sorted((str(i), int(np.int64(p.view(np.int64))), str(min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None)))
                  for (i, _), p, g in zip(rows, prints, groups))
    assert sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in got) == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def odd_vectors(spark, n=300, dims=16):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(n, dims)).astype(np.float32)
    rows[50:90] = rows[0] + rng.normal(size=(40, dims)) * 0.15
    rows[100:110] = rows[7]
    listed = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(n, None), (n + 1, [0.0] * dims), (n + 2, [float("nan")] * dims), (n + 3, [None] * dims), (n + 4, []), (5, listed[5][1])]
    return spark.createDataFrame(listed + odd, "vec_id long, embedding array<float>"), listed + odd, n


def unit(rows):
    x = np.array([r for _, r in rows], np.float32).astype(float)
    return x / np.linalg.norm(x, axis=1)[:, None]


def test_vector_groups_match_all_pairs(spark):
    vectors, rows, n = odd_vectors(spark)
    sound = rows[:n] + rows[-1:]
    linked = unit(sound) @ unit(sound).T >= 0.9
    want = {}
    for (i, _), count, root in zip(sound, linked.sum(1) - 1, components(linked)):
        want.setdefault(i, []).append((count, sound[root][0]))
    got = {}
    for r in embedding_dedup.near_duplicate_vectors(vectors).collect():
        got.setdefault(r["vec_id"], []).append((r["n_links"], r["component_id"]))
    assert {k: v for k, v in got.items() if k < n} == want
    assert all(got[i] == [(0, i)] for i in range(n, n + 5))
    assert embedding_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_a_large_group_keeps_all_its_links(spark):
    """Half of the vectors are near copies, so over 100 of 300 sampled ones lie in their group."""
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(3_000, 64))
    rows[::2] = rows[0] + rng.normal(size=(1_500, 64)) * np.linalg.norm(rows[0]) / 8 * 0.23
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    distinct = spark.createDataFrame([(i, 1, r.tolist()) for i, r in enumerate(rows)], "node long, copies long, embedding array<double>")
    found = embedding_dedup.vector_links(distinct, "embedding", len(rows), min_cosine=0.9, named=12, pivots_per_row=0.1)
    got = {r["node"]: r["n"] for r in found.groupBy("node").agg({"links": "sum"}).toDF("node", "n").collect()}
    want = (rows @ rows.T >= 0.9).sum(1) - 1
    assert want.sum() > 1_000_000
    assert [got.get(i, 0) for i in range(len(rows))] == want.tolist()


def test_neighbours_match_brute_force(spark):
    vectors, rows, n = odd_vectors(spark)
    sound = rows[:n] + rows[-1:]
    ids, near = np.array([i for i, _ in sound]), unit(sound) @ unit(sound).T
    got = {}
    for r in nearest_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    found = total = 0
    for q in range(0, n, 10):
        order = [k for k in np.lexsort((ids, -near[q].round(9))) if k != q][:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        found += len({int(ids[k]) for k in order} & {v for v, _ in got[q].values()})
        total += 5
        for v, score in got[q].values():
            assert score == pytest.approx(near[q][v], abs=1e-9)
    assert found / total >= 0.9
    assert sorted(got) == list(range(0, n, 10))
    assert [got[100][k][0] for k in range(1, 6)] == [7, 101, 102, 103, 104]
    few = nearest_neighbours.nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert nearest_neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_small_shares_of_many_rows_are_not_lost(spark):
    """A few in a hundred million: rates below a millionth still choose rows."""
    part = spark.range(2_000_000).select(hash_part("id").alias("p"))
    low, high, mean, few = part.agg(F.min("p"), F.max("p"), F.avg("p"), F.count_if(F.col("p") < 5e-6)).first()
    assert 0 <= low < 5e-6 and 0.99999 < high < 1 and abs(mean - 0.5) < 0.01 and 1 <= few <= 40
    fine = part.where(F.col("p") < 1e-4).select((F.col("p") * 1e6 % 1 > 0.5).cast("int").alias("upper"))
    assert 0.3 < fine.agg(F.avg("upper")).first()[0] < 0.7


def test_columns_with_the_names_of_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7, 7, 7, "x"), (2, "a b c d", 7, 7, 7, "x")],
                                 "doc_id long, text string, component_id long, offset long, component long, sequence_id string")
    groups = simhash.near_duplicates(docs)
    assert sorted(groups.columns) == sorted({*docs.columns, "fingerprint"} - {"text"})
    assert [r["component_id"] for r in groups.collect()] == [1, 1]
    pieces = packing.pack_documents(docs)
    assert len(set(pieces.columns)) == len(pieces.columns) and {r["sequence_id"] for r in pieces.collect()} == {0}
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 9, 9), (2, [1.0, 0.1], 9, 9)],
                                    "vec_id long, embedding array<double>, n_links long, component_id long")
    found = embedding_dedup.near_duplicate_vectors(vectors)
    assert sorted(found.columns) == ["component_id", "embedding", "kept", "n_links", "vec_id"]
    assert [(r["n_links"], r["component_id"]) for r in found.collect()] == [(1, 1), (1, 1)]
