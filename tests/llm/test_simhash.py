"""SimHash groups against a comparison of all pairs, on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from cairn.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = (text or "").translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest id that each id reaches, by comparing all pairs."""
    name = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if j < i and name[i] != name[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if n == old else n for k, n in name.items()}
    return name


def test_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abÉé中") for _ in range(4)) for _ in range(300)]
    texts = [None, "", " \n", "One", "one two", "ONE two"]
    for _ in range(30):
        long = [rng.choice(words) for _ in range(rng.randint(3, 600))]
        texts += [" ".join(long), "\n".join(long).upper(), " ".join(long[:-1] + ["changed"])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component int").repartition(3)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", name) for i, name in groups_of(prints, 2).items()}


@pytest.mark.parametrize("parts, radius, tile", [(1, 2, 512), (4, 2, 8), (4, 3, 512), (8, 1, 8)])
def test_fingerprints_near_each_other(spark, monkeypatch, parts, radius, tile):
    """Chains and clusters of fingerprints, in tiles of all sizes."""
    from cairn.llm.components import connected_components
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(parts)
    found = [0, 2 ** 64 - 1]
    for _ in range(120):
        found.append(rng.choice(found) ^ sum(1 << rng.randrange(64) for _ in range(rng.choice([1, 1, 2, 5, 30]))) & 2 ** 64 - 1)
    signed = np.unique(np.array(found, np.uint64)).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius, parts)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = groups_of({p: p & 2 ** 64 - 1 for p in signed}, radius)
    assert {p: got.get(p, p) for p in signed} == want


def test_odd_rows(spark):
    rows = [(None, "a b c"), (None, "other words here"), (5, "a b c"), (5, "a b c"), (7, None)]
    got = simhash.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [
        ("5", "5"), ("5", "5"), ("7", "7"), ("None", "5"), ("None", "None")]
    assert simhash.simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
