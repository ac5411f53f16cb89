"""Similarity join, components and shards against brute force.  All texts are made up for the test."""

import random

import numpy as np
import pytest
from perfledger.llm import components, sharding, similarity


def near_copies(seed: int, groups: int = 12) -> list[tuple[int, str]]:
    draw = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [str(draw.randint(0, 10**6)) for _ in range(draw.choice([3, 8, 40, 150]))]
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = str(draw.randint(0, 10**6))
            rows.append((1000 - len(rows), " ".join(copy)))
    return rows


def brute_components(rows, length, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    lowest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if lowest[b] < lowest[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    lowest[a], changed = lowest[b], True
    return sorted((i, len(s), lowest[i]) for i, s in sets.items())


@pytest.mark.parametrize("length,percent", [(4, 85), (5, 80)])
def test_join_equals_brute_force(spark, length, percent):
    rows = [*near_copies(length), (2000, None), (2001, "  "), (2002, "A b"), (2003, "a B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similarity.similar_components(docs, similarity.Shingles(length, percent)).collect()
    assert sorted(map(tuple, found)) == brute_components(rows, length, percent)


def test_linked_sets_share_a_signature():
    draw = np.random.default_rng(4)
    for _ in range(400):
        size, percent = int(draw.integers(6, 900)), int(draw.choice([80, 85, 90]))
        differing = (100 - percent) * size // 100
        whole = np.unique(draw.integers(0, 2**63, size, np.uint64) * np.uint64(2))
        less = np.sort(draw.permutation(whole)[differing:]) if draw.random() < 0.5 else whole[differing:]
        assert len(less) * 100 < percent * len(whole) or differing == 0 or np.intersect1d(similarity.signatures(whole, percent), similarity.signatures(less, percent)).size


def test_linked_sets_share_more_signatures_than_are_left_out():
    draw = np.random.default_rng(5)
    for _ in range(300):
        size, percent = int(draw.integers(20, 900)), int(draw.choice([80, 85, 90]))
        whole = np.unique(draw.integers(0, 2**63, size, np.uint64) * np.uint64(2))
        less = np.sort(draw.permutation(whole)[int(draw.integers(1, 1 + (100 - percent) * len(whole) // 100)) :])
        assert similarity.Shingles(5, percent).linked(whole, less)
        common = np.intersect1d(similarity.signatures(whole, percent), similarity.signatures(less, percent))
        bands = np.bincount((common & np.uint64((1 << similarity.BAND_BITS) - 1)).astype(int))
        assert any(n > similarity._common_ones(percent, b) for b, n in enumerate(bands))


def test_passage_shared_by_many_hides_no_link(spark):
    """Made-up texts with one passage in all of them, and pairs of near copies among them."""
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for i in range(60):
        own = [str(draw.randint(0, 10**6)) for _ in range(100)]
        rows.append((2 * i, " ".join(own[:50] + passage + own[50:])))
        own[draw.randrange(100)] = "changed"
        rows.append((2 * i + 1, " ".join(own[:50] + passage + own[50:])))
    found = similarity.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), similarity.Shingles())
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found.collect())


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(3, text, 1), (2, text, 2), (2, text, 3), (5, None, 4), (6, "", 5), (None, text, 6), (7, "other words", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    kept = similarity.drop_similar(docs, similarity.Shingles())
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "5", "6", "7"]
    assert similarity.drop_similar(docs.limit(0), similarity.Shingles()).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{kind}{i}" for i in range(50)) for kind in "abc")
    rows = [(5, a), (5, b), (9, a), (None, c), (None, c), (None, ""), (None, ""), (None, None)]
    kept = similarity.drop_similar(spark.createDataFrame(rows, "doc_id long, text string"), similarity.Shingles())
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(5, a), (5, b), (None, c), (None, ""), (None, ""), (None, None)]))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_differencing_balances_and_places_every_sum():
    partials = [[8], [7], [6], [5], [4]]
    final = sharding.differencing(partials, 2)
    sums = [sum(p[0] for p, f in zip(partials, final) if f[0] == part) for part in range(2)]
    assert sorted(sums) == [14, 16]
    assert sharding.differencing([], 4) == []


def test_runs_are_combined_level_by_level(spark):
    draw = random.Random(8)
    sizes = [(run, part, draw.randint(1, 10**6)) for run in range(40) for part in range(4) if run or part < 2]
    sums = spark.createDataFrame(sizes, "run long, part int, size long")
    shard_of = {(r["run"], r["part"]): r["shard"] for r in sharding.combine_runs(sums, 40, 4, at_once=4).collect()}
    assert len(shard_of) == len(sizes)
    assert all(len({shard_of[run, part] for part in range(4)}) == 4 for run in range(1, 40))
    total = [sum(size for run, part, size in sizes if shard_of[run, part] == shard) for shard in range(4)]
    assert max(total) - min(total) < 10**6


def test_shards_keep_equal_texts_together(spark):
    draw = random.Random(6)
    rows = [(i, "x" * draw.randint(1, 400)) for i in range(300)] + [(7, "seven"), (None, "none"), (800, None), (801, "")]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert len(found) == len(rows)
    total = [sum(r["size"] for r in found if r["shard"] == s) for s in range(5)]
    assert sum(total) == sum(len(t or "") + 1 for _, t in rows) and max(total) - min(total) <= 5
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sum(r["shard"] == s for r in found))) for s in range(5))
    by_text = {}
    texts = {i: t for i, t in rows if i != 7}
    for r in found:
        if r["doc_id"] in texts:
            by_text.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 5).count() == 0


def test_linked_sets_share_a_difference_from_their_centre():
    """Sets made by editing one centre, near and far, with words put in, taken out or swapped; keys in any one order."""
    draw = np.random.default_rng(9)
    checked = 0
    for _ in range(3000):
        percent, size = int(draw.choice([80, 85])), int(draw.integers(10, 120))
        centre = np.unique(draw.integers(0, 2**63, size, np.uint64))
        base = np.union1d(draw.permutation(centre)[int(draw.integers(0, size // 3)) :], draw.integers(0, 2**63, int(draw.integers(0, size // 3)), np.uint64))
        pair = [np.union1d(draw.permutation(base)[int(draw.integers(0, 1 + size // 12)) :], draw.integers(0, 2**63, int(draw.integers(0, 1 + size // 12)), np.uint64)) for _ in range(2)]
        scheme, order = similarity.Shingles(5, percent), draw.integers(0, 2**63, 1, np.uint64)
        sides = []
        for own in pair:
            keys, early, late, near, inner = similarity.differences(own, centre, 7, percent)
            keys = keys[np.argsort(keys ^ order)]
            sides.append((keys[:early], keys[: max(early, late)], near, inner))
        x, y = sides
        assert [x[3], y[3]] == [scheme.linked(p, centre) for p in pair]
        if not scheme.linked(*pair) or (x[3] and y[3]) or not (x[2] or y[2]):
            continue
        checked += 1
        assert any(a[2] and not b[3] and np.intersect1d(a[0], b[1] if a[3] else b[0]).size for a, b in ((x, y), (y, x)))
    assert checked > 200
