"""Tokenizer alignment against a brute-force version over byte positions. All texts here are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from lendwatch.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def plain(coder, texts):
    """What align_documents returns, from each token's byte range compared with every other."""
    links, groups, sizes = [], [], []
    for text in texts:
        a, b = coder.encode(text or "")
        ranges = []
        for ids, names in ((a, coder.bytes_a), (b, coder.bytes_b)):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at := at + len(names[i])))
            ranges.append(own)
        links.append([(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e])
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        parts = [["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in ranges)] for low, high in zip([0, *cuts], cuts)]
        groups.append(";".join(p[0] for p in parts))
        sizes.append((len(a), len(b), len(cuts), len(links[-1])))
    totals = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, j), n in totals.items():
        highest[j] = max(highest[j], n)
    return [(*size, text, sum(totals[p] == highest[p[1]] for p in own), sum(totals[p] for p in own)) for size, text, own in zip(sizes, groups, links)]


def test_equals_brute_force(spark, files, odd):
    texts = ["Tokenizers disagree, e.g. on   blanks\n\nand naïve façades — 日本語 too 🎉", "the cat and the hat and the bat", "the the the", "<s> </s> <|endoftext|> ▁", "▁", " lead", "x" * 50, "3.14159 2,71828", None, "", "don't stop", "don't stop"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in alignment.align_documents(docs, *files).collect()}
    expected = plain(alignment.TwoTokenizers(*files), texts)
    for k, want in enumerate(expected):
        r = got[k]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"], r["n_best"], r["count_sum"]) == want, texts[k]
        assert r["groups_sha256"] == (hashlib.sha256(want[4].encode()).hexdigest() if want[4] else "")
    assert got[4]["n_a"] == 0 and got[3]["n_a"] == 0  # the piece tokenizer turns this mark into a blank


def test_small_blocks_change_nothing(spark, files, documents):
    docs = documents.limit(300).coalesce(1)
    whole = sorted(alignment.align_documents(docs, *files).collect())
    assert sorted(alignment.align_documents(docs, *files, block_chars=5000).collect()) == whole


def test_odd_rows(spark, files, odd):
    got = alignment.align_documents(odd, *files, with_groups=False)
    assert got.count() == 12 and "groups" not in got.columns
    assert alignment.align_documents(odd.limit(0), *files).count() == 0


def test_ranks_gallop_like_a_sorted_search():
    rng = np.random.default_rng(3)
    for _ in range(300):
        last = int(rng.integers(1, 400))
        long, short = (np.unique([*rng.integers(1, last + 1, int(rng.integers(0, 200))), last]) for _ in range(2))
        assert alignment.ranks(short.tolist(), long.tolist()) == np.searchsorted(long, short).tolist()
