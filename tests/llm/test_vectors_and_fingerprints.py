"""Vector codes, clusters and fingerprint groups against plain Python versions of what they promise."""

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from starmart.llm.clusters import clustered, nearest_centroids, principal_axes, rotated
from starmart.llm.codes import PartTrie, compressed
from starmart.llm.simhash import close_fingerprints, fingerprint, similar_fingerprints
from tests.plan_text import plan_text

NAN, INF = float("nan"), float("inf")


def made_up_vectors(n: int, dimensions: int) -> list[tuple]:
    """Vectors on a coarse grid, so that parts repeat and distances tie, with odd ones among them."""
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-4, 5) / 8 for _ in range(dimensions)], rng.choice([None, 1, 2])) for i in range(n)]
    odd = [None, [0.1] * (dimensions - 1) + [None], [NAN] + [0.1] * (dimensions - 1), [INF] * dimensions, [0.5] * 3, []]
    # Repeated rows, one id for two vectors, and one very common vector.
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + rows[:3] + [(5, rows[9][1], 2)] + [(1000 + i, rows[7][1], None) for i in range(50)]


def kept(rows: list[tuple], scale: int, dimensions: int) -> list[tuple]:
    fine = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    return sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if fine(v))


def square(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(v, entries) -> int:
    return min(range(len(entries)), key=lambda e: (square(v, entries[e]), e))


def means(groups, entries):
    return [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if groups[e] else old for e, old in enumerate(entries)]


def frame(spark, rows):
    # Columns named like those that the jobs add.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, code string, whole int")


def test_codes_match_brute_force(spark):
    rows = made_up_vectors(200, 8)
    good = kept(rows, 4096, 8)
    books = [[v[p:p + 2] for _, v, _ in good[:5]] for p in range(0, 8, 2)]
    for _ in range(3):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v, _ in good:
                groups[nearest(v[2 * p:2 * p + 2], book)].append(v[2 * p:2 * p + 2])
            books[p] = means(groups, book)
    want = []
    for i, v, label in good:
        code = [nearest(v[2 * p:2 * p + 2], book) for p, book in enumerate(books)]
        want.append((i, "".join(f"{c:02x}" for c in code), sum(square(v[2 * p:2 * p + 2], books[p][c]) for p, c in enumerate(code)), label))
    by_label = Counter()
    for *_, error, label in want:
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = compressed(frame(spark, rows), dimensions=8, parts=4, entries=5, rounds=3).collect()
    assert sorted(map(tuple, got)) == sorted((i, code, error, by_label[label], digest) for i, code, error, label in want)


def test_trie_walk_in_small_blocks(monkeypatch):
    monkeypatch.setattr("starmart.llm.codes.BLOCK", 3)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (6, 4))
    trie = PartTrie(parts)
    code, distance = trie.nearest(entries)
    every = ((parts[:, None] - entries) ** 2).sum(2)
    assert (code[trie.leaf_of] == every.argmin(1)).all() and (distance[trie.leaf_of] == every.min(1)).all()
    assert len(trie.leaves) == len(np.unique(parts, axis=0)) and trie.times.sum() == 500


def test_clusters_match_brute_force(spark):
    rows = made_up_vectors(300, 6)
    good = kept(rows, 1024, 6)
    centroids = [v for _, v, _ in sorted(good, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:4]]
    for _ in range(5):
        groups = defaultdict(list)
        for _, v, _ in good:
            groups[nearest(v, centroids)].append(v)
        centroids = means(groups, centroids)
    want = [(i, c := nearest(v, centroids), square(v, centroids[c])) for i, v, _ in good]
    inertia = Counter()
    for _, c, d in want:
        inertia[c] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = clustered(frame(spark, rows), k=4, rounds=5, dimensions=6).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in want)


def test_bounds_spare_distances_to_far_centroids(spark):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-2000, 2000, (8, 20))
    vectors = centroids[rng.integers(0, 8, 400)] + rng.integers(-100, 100, (400, 20))
    whole = spark.createDataFrame([(v.tolist(),) for v in vectors], "whole array<int>")
    mean, axes = principal_axes(whole, 20, 5)
    best, distance, measured = nearest_centroids(vectors, *rotated(vectors, mean, axes), centroids, mean, axes)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all() and measured < 500


def test_few_or_no_vectors(spark):
    for rows in ([], [(1, None, None)], [(1, [0.5] * 64, None), (2, [0.25] * 64, None)]):
        n = len(kept(rows, 1, 64))
        assert compressed(frame(spark, rows)).count() == clustered(frame(spark, rows)).count() == n


def test_fingerprint_takes_the_majority_of_each_bit():
    def plain(text):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    for text in ("", " \n", "One", "one two", "a b c", "A b C d", "x y " * 50, "b\u00e9   c d\te", "w " + "v w u " * 20000):
        assert fingerprint(text.encode()) % 2 ** 64 == plain(text)
    assert fingerprint(None) == 0 and fingerprint("É a b".encode()) != fingerprint("é a b".encode())


def test_close_fingerprints_are_all_pairs_within_two_bits(spark):
    rng, numbers = random.Random(8), set()
    for _ in range(40):
        base = rng.getrandbits(64)
        numbers |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    numbers |= {0, 2 ** 64 - 1, 1, 2 ** 63, 2 ** 63 + 1, 3}
    signed = [n - 2 ** 64 if n >= 2 ** 63 else n for n in numbers]
    want = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 2}
    got = close_fingerprints(spark.createDataFrame([(n,) for n in signed], "node long")).collect()
    assert {tuple(r) for r in got} == want and len(got) <= 2 * len(want)


def test_grid_points_of_fingerprints_are_not_gathered_on_the_driver(spark):
    assert "Broadcast" not in plan_text(close_fingerprints(spark.createDataFrame([(n,) for n in range(9)], "node long")))


def test_fingerprint_groups(spark):
    words = [f"w{i}" for i in range(500)]
    prose = lambda seed, n=800: random.Random(seed).choices(words, k=n)
    texts = [(10 * f + c, " ".join(prose(f)[:800 - c] + ["x"] * (c % 3))) for f in range(6) for c in range(6)]
    texts += [(100, None), (101, ""), (99, " "), (102, "one"), (None, " ".join(prose(0))), (None, "alone"), (7, "alone but numbered")]
    texts += [texts[0]]
    signs = [fingerprint((t or "").encode()) % 2 ** 64 for _, t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (signs[a] ^ signs[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, f"{s:016x}", least[g]) for (i, _), s, g in zip(texts, signs, group))
    got = similar_fingerprints(spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, node string")).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == want
    assert len(set(least.values())) < len(texts) - 12
    assert similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
