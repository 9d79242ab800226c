"""Fingerprints and groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, code int"


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    """Each code with the codes reachable by steps of at most ``radius`` bits."""
    left, found = set(codes), {}
    while left:
        group, todo = set(), [min(left)]
        while todo:
            code = todo.pop()
            if code in left:
                left.remove(code)
                group.add(code)
                todo += [c for c in left if (c ^ code).bit_count() <= radius]
        found |= {c: frozenset(group) for c in group}
    return found


def test_rows_link_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choices([f"w{i}É" for i in range(300)], k=n))
    base = prose(400)
    near = [base.replace(" w7É ", f" x{i} ", 1) for i in range(30)]
    texts = [None, "", " \n", "One", "one", "a B", "a b c d", base, base, base.upper(), *near, *[prose(60) for _ in range(40)], prose(30_000)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, base, None, None), (None, base, None, None), (None, prose(9), None, None)]
    got = simhash.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    codes = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    groups = plain_groups([c for _, c in codes], 2)
    assert len(groups[codes[7][1]]) > 1
    want = [(i, f"{c:016x}", min((j for j, d in codes if d in groups[c] and j is not None), default=None)) for i, c in codes]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("slices,block_rows,radius", [(4, 4096, 2), (8, 20, 2), (16, 4096, 2), (4, 30, 3)])
def test_tiles_lose_no_link(spark, slices, block_rows, radius):
    rng = random.Random(slices)
    codes = {0, 2**64 - 1, 1, 2**63}
    for _ in range(25):
        code = rng.getrandbits(64)
        for _ in range(12):
            codes.add(code)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                code ^= 1 << bit
    signed = np.array(sorted(codes), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.code_links(spark.createDataFrame([(c,) for c in signed], "code long"), radius, slices, block_rows).collect()
    joined = {c: {c} for c in codes}
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for c in joined[b]:
                joined[c] = joined[a]
    assert {c: frozenset(g) for c, g in joined.items()} == plain_groups(codes, radius)
