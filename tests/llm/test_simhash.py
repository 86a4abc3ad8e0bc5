"""SimHash near-duplicates against a plain comparison of all pairs."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from behavio.llm import simhash


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = dict(zip(prints, prints, strict=True))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in prints}


def test_prints_up_to_three_bits_apart_share_a_key():
    patterns = simhash.error_patterns()
    errors = np.array([sum(1 << b for b in bits) for n in (1, 2, 3) for bits in combinations(range(64), n)], np.uint64)
    for base in (0, 0x0123456789ABCDEF):
        own = simhash.golay_keys(np.array([base], np.uint64), patterns)[1]
        at, keys = simhash.golay_keys(errors ^ np.uint64(base), patterns)
        assert len(set(at[np.isin(keys, own)].tolist())) == len(errors)


@pytest.mark.parametrize("tile", [4096, 3])
def test_links_join_what_a_plain_comparison_joins(spark, tile):
    rng = np.random.default_rng(5)
    prints = set()
    for base in rng.integers(0, 2**63, 12).tolist():
        for _ in range(15):  # walks of small steps, so that chains are longer than three bits
            prints.add(base)
            for bit in rng.integers(0, 64, rng.integers(1, 6)).tolist():
                base ^= 1 << bit
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.root for r in simhash.components(simhash.links(df, tile=tile)).collect()}
    unsigned = {p: p % (1 << 64) for p in prints}
    assert {p: got.get(p, p) for p in prints} == plain_components(unsigned)


def test_odd_rows(spark):
    long = "Word " * 30_000 + "end"
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, base), (4, base), (5, base.upper()), (6, "one"), (7, "One"), (8, long),
            (9, long + "\x0b"), (10, "É one"), (11, "é one"), (None, "nobody else has this text"), (12, "a b c")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, fingerprint string, component_id string")
    got = sorted((r.doc_id or 0, r.fingerprint % (1 << 64), r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    prints = {i or 0: plain_fingerprint(t) for i, t in rows}
    roots = plain_components(prints)
    assert got == sorted((i or 0, prints[i or 0], roots[i or 0]) for i, _ in rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
