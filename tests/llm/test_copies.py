"""Exact and near copies against brute force, on made-up texts."""

import random

from pyspark.sql import functions as F

from metricweave.llm.exact_dedup import exact_groups
from metricweave.llm.fingerprints import MinHasher
from metricweave.llm.links import connected_groups, near_equal_pairs, region_links
from metricweave.llm.near_dedup import DEPTH, TREES, forest_pairs, near_groups, sketched


def test_equal_texts_are_grouped_and_collisions_are_not(documents, odd_rows):
    for content_hash in (F.md5, F.length):  # the length collides
        found = {r["doc_id"]: r for r in exact_groups(documents(odd_rows), "max", content_hash).collect()}
        assert {k: r["keep_id"] for k, r in found.items()} == {1: 2, 2: 2, 3: 3, 4: 5, 5: 5, None: 5, 7: 7, 8: 8, 9: 9}
        assert found[5]["group_size"] == 4 and found[1]["group_size"] == 2 and found[8]["group_size"] == 1
        assert {k for k, r in found.items() if r["kept"]} == {2, 3, 5, 7, 8, 9}
    assert {r["keep_id"] for r in exact_groups(documents(odd_rows)).collect()} == {1, 3, 4, 7, 8, 9}
    assert exact_groups(documents([])).count() == 0


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_equal_brute_force(documents, odd_rows):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice((3, 30, 120, 400)))]
        for _ in range(rng.choice((1, 2, 25))):
            words = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 25) + 1)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10_000)}"
            rows.append((100 + len(rows), " ".join(words)))
    sets = {i: shingles(t, 4) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    found = {r["doc_id"]: r for r in near_groups(documents(rows), shingle=4).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (root[i] == i) for i, r in found.items())


def test_copies_that_only_their_base_links_are_one_group(documents):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    rows = [(2000, " ".join(base))]
    for i in range(900):
        changed = {50 * part + rng.randrange(5, 45) for part in range(6)}
        rows.append((i, " ".join(f"e{i}" if at in changed else word for at, word in enumerate(base))))
    rows += [(3000 + i, " ".join(f"v{i}" if at % 20 == 9 else word for at, word in enumerate(base))) for i in range(40)]  # too far from all
    found = {r["doc_id"]: r["component_id"] for r in near_groups(documents(rows)).collect()}
    assert found == {i: 0 for i in range(900)} | {2000: 0} | {3000 + i: 3000 + i for i in range(40)}


def test_texts_of_a_known_group_are_not_paired_again(documents):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(f"e{i}" if at == i else word for at, word in enumerate(base))) for i in range(100)]
    texts = sketched(documents(rows), MinHasher(TREES * DEPTH))
    pairs = forest_pairs(texts.selectExpr("*", "doc_id % 2 as group")).where("not crowded").collect()
    assert pairs and all(r["a"] % 2 != r["b"] % 2 for r in pairs)
    assert forest_pairs(texts.selectExpr("*", "0L as group")).where("not crowded").count() == 0


def test_blocks_of_a_region_all_meet(documents):
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(f"e{i}" if at in (10 * (i % 9) + 5, 97) else w for at, w in enumerate(base)) for i in range(60)]
    docs = documents([*enumerate(texts)]).select("doc_id", "text")
    sets = [shingles(t, 5) for t in texts]
    near = [(a, b) for a in range(60) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    regions = docs.selectExpr("doc_id as node", "0L as `group`")
    groups = docs.where("doc_id % 2 = 0").selectExpr("doc_id as node", "0L as `group`")
    for block in (1_000, 5_000, 500_000):
        links = region_links(docs, regions, groups, MinHasher(), 80, block)
        found = connected_groups(groups.toDF("a", "b").union(links)).collect()
        expected = connected_groups(groups.toDF("a", "b").union(docs.sparkSession.createDataFrame(near, "a long, b long"))).collect()
        assert {tuple(r) for r in found} == {tuple(r) for r in expected}


def test_near_copies_of_odd_rows(documents, odd_rows):
    found = {r["doc_id"]: r for r in near_groups(documents(odd_rows)).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, None: 4, 7: 7, 8: 8, 9: 9}
    assert [found[k]["n_shingles"] for k in (1, 3, 4, 8)] == [0, 0, 1, 1]
    assert near_groups(documents([])).count() == 0


def test_long_chains_and_stars_become_one_group(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 50)]
    found = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_banded_pairs_equal_brute_force(documents, odd_rows):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(f"e{i}" if at in set(range(i * 9, i * 9 + 4 * (i % 4))) else w for at, w in enumerate(base))) for i in range(12)]
    rows += [(100 + i, " ".join(f"v{rng.randrange(9999)}" for _ in range(50))) for i in range(5)]
    sets = {i: shingles(t, 5) for i, t in rows}
    expected = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert expected and {(r["a"], r["b"]) for r in near_equal_pairs(documents(rows)).collect()} == expected
    assert {(r["a"], r["b"]) for r in near_equal_pairs(documents(odd_rows)).collect()} == {(4, 5)}
