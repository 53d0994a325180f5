"""Prefix tree, shards and whitening against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import prefix_trie as trie
from eventide.llm.prefix_trie import prefix_trie
from eventide.llm.sharding import propagate_shards, shard_documents
from eventide.llm.whitening import leading_eigenpairs, whiten

TURNS = "conv_id long, turn long, role string, text string, n long, path string, key string, depth int"


def tree_by_brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in found if n[:-1] == node and len(n) == len(node) + 1]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(found[n][5] for n in below) or 1, saved + sum(found[n][6] for n in below),
                       hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
    return Counter(found.values())


def made_up_conversations():
    """Invented chats: random walks over few sentences, copies, openings of others, long ones that part late, odd turns."""
    rng = random.Random(4)
    walks = {i: [(rng.choice("ua"), rng.choice(["hi", "ok", "naïve 日本", ""])) for _ in range(rng.randint(1, 6))] for i in range(60)}
    long = [("u", f"turn {i}") for i in range(40)]
    return walks | {100: long, 101: long[:37] + [("a", "parted")] * 30, 102: long, 103: long[:20], 104: [("", "x" * 5000)],
                    **{i: [("u", "same"), ("a", "same")] for i in range(200, 260)}}


def test_tree_equals_brute_force(spark):
    conversations = made_up_conversations()
    rows = [(c, None if i == 0 else i, r or None, t or None, 7, "p", "k", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "u", "no conversation", 7, "p", "k", 1)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(5,), (300,), (-1,)], "conv_id long")  # 300 and -1 have no turns
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    assert Counter(map(tuple, found.collect())) == tree_by_brute_force(conversations | {300: [], -1: []})


def test_tree_of_nothing_and_of_repeated_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
    rows = [(1, 1, "u", "a", 0, "", "", 0)] * 2 + [(1, None, None, None, 0, "", "", 0)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert Counter(map(tuple, found)) == tree_by_brute_force({1: [("", ""), ("u", "a"), ("u", "a")]})


def test_ids_are_hashed_across_batches():
    frames = [trie.pd.DataFrame({"key": list(k), "conv_id": ids}) for k, ids in (("aab", [1, 2, 3]), ("bb", [4, 5]), ("c", [6]))]
    found = {r.key: r.ends for frame in trie._hash_ids(iter(frames)) for r in frame.itertuples()}
    assert found == {k: hashlib.sha256(s).hexdigest() for k, s in (("a", b"1,2"), ("b", b"3,4,5"), ("c", b"6"))}


def test_shards_are_even_and_keep_equal_texts_together(spark, documents, texts):
    found = shard_documents(documents).collect()
    slots, where = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        where[texts[r["doc_id"]] or ""].add(r["shard"])
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(len(shards) == 1 for shards in where.values())


def test_shards_of_nothing_and_of_repeated_rows(spark, no_documents, loose_rows):
    assert shard_documents(no_documents).collect() == []
    assert sorted((r["shard"], r["slot"]) for r in shard_documents(loose_rows, 2).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_hot_group_is_split_over_few_shards(spark):
    nodes = spark.range(4000).withColumnRenamed("id", "node")
    links = nodes.selectExpr("node", "case when node < 1400 then 'hot' when node < 2000 then 'g' || node % 150 end as link")
    shards = {r["node"]: r["shard"] for r in propagate_shards(nodes, links).collect()}
    assert sorted(Counter(shards.values()).values()) == [500] * 8
    assert len({shards[i] for i in range(1400)}) <= 5
    split = sum(len({shards[i] for i in range(1400, 2000) if i % 150 == g}) > 1 for g in range(150))
    assert split == 0


def test_labels_spread_over_chains_of_links(spark):
    # Made-up chains: each node is linked with the next one only, 20 to a chain.
    nodes = spark.range(1600).withColumnRenamed("id", "node")
    links = nodes.selectExpr("node", "explode(array(node, if(node % 20 = 0, null, node - 1))) as link")
    shards = {r["node"]: r["shard"] for r in propagate_shards(nodes, links).collect()}
    assert sorted(Counter(shards.values()).values()) == [200] * 8
    kept = sum(shards[i] == shards[i - 1] for i in range(1600) if i % 20)
    assert kept > 0.5 * 1520  # an eighth would be kept by chance


@pytest.mark.parametrize("dims", [1, 5, 40, 300])
def test_eigenpairs_are_those_of_a_dense_solver(dims):
    rng = np.random.default_rng(dims)
    half = rng.standard_normal((dims, dims)) * np.linspace(1, 3, dims)
    matrix = half @ half.T
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, dims, 6)
    dense, exact = np.linalg.eigh(matrix)
    assert np.allclose(values, dense[::-1][:6], rtol=1e-12)
    assert np.abs(np.abs(vectors.T @ exact[:, ::-1][:, :6]) - np.eye(min(6, dims))).max() < 1e-8


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) * np.arange(1, 13)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11 + [None], [math.nan] + [0.0] * 11, [math.inf] * 12, [1.0, 2.0], [3e38] * 12]
    rows = [(i, v, i, 0.5) for i, v in enumerate(vectors + vectors[:40] + odd)]  # 40 vectors occur twice
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x long, whitened double").repartition(3), 5)
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    apart = x * 300 - x.sum(0)
    values, directions = np.linalg.eigh((apart / 300).T @ (apart / 300) / 300)
    want = (apart / 300) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = found.toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 340 * 5 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-12
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(table[:300]) - np.abs(want)).max() < 1e-9 and np.array_equal(table[300:], table[:40])
    assert got["deviation"].tolist()[::5][:300] == (apart ** 2).sum(1).tolist()
    assert np.allclose(got["explained"].to_numpy()[:5], values[::-1][:5] / values.sum(), rtol=1e-12)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert [(r["vec_id"], r["component"], round(abs(r["whitened"]), 12)) for r in sorted(flat)] == [(1, 1, 1.0), (2, 1, 1.0)]
