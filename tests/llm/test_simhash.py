"""SimHash groups against a brute-force version. All texts and fingerprints here are made up."""

import itertools
import random

import xxhash

from lendwatch.llm import simhash


def plain_print(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    parts = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    """The smallest index that links lead to, by comparing all pairs."""
    names = sorted(set(prints))
    root = {p: p for p in names}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(names, 2):
        if (a ^ b).bit_count() <= radius:
            root[find(a)] = find(b)
    lowest = {}
    for i, p in enumerate(prints):
        lowest.setdefault(find(p), i)
    return [lowest[find(p)] for p in prints]


def test_fingerprint_equals_the_majority_of_bits():
    texts = ["", None, " \n", "One", "One two", "one TWO  three", "É è É è É", "a b c d e f a b c", "x" * 5000, "tab\tand\x0bfeed\x0cend\x1fno cut"]
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == [plain_print(t) for t in texts]


def test_masks_miss_no_pair():
    rng = random.Random(4)
    free = rng.getrandbits(64)
    for whole, radius in (((1 << 64) - 1, 3), (free, 3), (free, 2)):
        masks = simhash.covering_masks(whole, radius)
        bits = [b for b in range(64) if whole >> b & 1]
        assert all(m & ~whole == 0 for m in masks)
        for chosen in itertools.combinations(bits[:40], radius):
            apart = sum(1 << b for b in chosen)
            assert any(not m & apart for m in masks)


def test_groups_equal_brute_force_with_a_large_group(spark, monkeypatch):
    rng = random.Random(8)
    prints = [rng.getrandbits(64) for _ in range(300)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for p in prints]
    prints += [prints[0] ^ rng.getrandbits(9) << 20 for _ in range(400)]  # many within few bits, in chains
    rng.shuffle(prints)
    distinct = spark.createDataFrame([(simhash._signed(p),) for p in sorted(set(prints))], "print long")
    monkeypatch.setattr(simhash, "BUCKET", 20)  # so that large buckets are cut again
    classes = {r["node"] % (1 << 64): r["class"] for r in simhash.components(simhash.close_prints(distinct, 3)).collect()}
    got = {}
    groups = [got.setdefault(classes.get(p, simhash._signed(p)), i) for i, p in enumerate(prints)]
    assert groups == plain_groups(prints)


def test_documents_equal_brute_force(spark, odd, documents):
    rows = sorted((r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect())
    prints = [plain_print(t) for _, t in rows]
    expected = {i: (f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, plain_groups(prints))}
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.similar_prints(documents).collect()} == expected
    got = simhash.similar_prints(odd).collect()
    assert len(got) == 12
    assert {r["component_id"] for r in got if r["doc_id"] in (4, 5, 6)} == {4}
    assert {r["component_id"] for r in got if r["doc_id"] in (1, 2, None)} == {1}
    assert simhash.similar_prints(odd.limit(0)).count() == 0
