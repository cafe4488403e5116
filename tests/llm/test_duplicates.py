"""Exact and near-duplicate groups against brute force, on rows made up for the tests."""

import hashlib

import numpy as np
import xxhash

from clickfeatures.llm import components, exact_dedup, simhash

# Invented texts; a hot group, an empty and a null text, and a column whose name the operator uses inside.
ROWS = [(i, "same words in many rows here", "x") for i in range(60)] + [
    (60, "", "x"), (61, None, None), (62, "a b", "x"), (63, "A b", "x"), (64, "one two three four five six", None),
]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)


def test_exact_duplicates_match_brute_force(spark):
    for counters in (1, 1024):
        found = {r.doc_id: r for r in exact_dedup.exact_duplicates(_docs(spark), counters=counters).collect()}
        assert len(found) == len(ROWS)
        for doc_id, text, _ in ROWS:
            same = [i for i, other, _ in ROWS if (other or "") == (text or "")]
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
            assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(_docs(spark))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id for r in kept.collect()) == [59, 61, 62, 63, 64]


def test_empty_tables(spark):
    assert exact_dedup.exact_duplicates(_docs(spark, [])).count() == 0
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def _plain_simhash(text):
    words = text.encode().lower().decode().split(" ")  # A-Z only
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_counts_bits_of_repeated_shingles():
    for text in ("one", "a b c d e f g", " ".join(["x y"] * 700), "Über den Wolken " * 3 + "z"):
        assert simhash.simhash(text) % 2**64 == _plain_simhash(text.strip())
    assert simhash.simhash("") == simhash.simhash(" \n\t") == 0


def test_near_fingerprints_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(1)
    prints = [int(x) for x in draw.integers(-(2**63), 2**63, 300)]
    for center in prints[:3]:  # dense groups, so that buckets exceed the block size
        prints += [center ^ (1 << int(a)) ^ (1 << int(b)) for a, b in draw.integers(0, 63, (60, 2))]
    prints = sorted(set(prints))
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), block=7)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    root = {p: p for p in prints}
    for _ in range(6):
        for p in prints:
            root[p] = min(root[q] for q in prints if ((p ^ q) % 2**64).bit_count() <= 4)
    assert {p: found.get(p, p) for p in prints} == root


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made up: repeated rows, null ids, and one id with two texts.
    rows = [(5, "A", "x"), (5, "B", "x"), (7, "A", "x"), (8, "C", "x"), (8, "C", "x"), (None, "C", "x"),
            (None, "D", "x"), (None, "D", "x")]
    for drop, kept in (
        (exact_dedup.drop_exact_duplicates, [(7, "A"), (5, "B"), (8, "C"), (None, "D")]),
        (simhash.drop_near_duplicates, [(5, "A"), (5, "B"), (8, "C"), (None, "D")]),
    ):
        found = drop(_docs(spark, rows))
        assert found.columns == ["doc_id", "text", "digest"]
        assert sorted(((r.doc_id, r.text) for r in found.collect()), key=lambda r: r[1]) == kept
