"""Text operators against plain versions of what they compute. All texts here are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendwatch.llm import credentials, jaccard, personal, pieces, quality, tiling
from lendwatch.llm.graph import components
from lendwatch.llm.tagger import Tagger

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_pieces_equal_the_library(spark, odd):
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        coder = pieces.PieceCoder(file.read())
    rng = random.Random(4)
    parts = [*" \n\t▁aeinrst09.,é中　\x00🙂-_/", "tion", "programming", "</s>", "  ", "Hello", "²."]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(16)))
        want = sp.encode(text, add_bos=True, add_eos=True)
        assert coder.encode(text).tolist() == want, repr(text)
        assert coder.decode(coder.encode(text)) == sp.decode(want)
    rows = pieces.encode_documents(odd, MODEL).collect()
    assert len(rows) == 12
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (4, 5)} == {2}


def _components(docs: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in docs.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_jaccard_components_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]
    docs = {}
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 12, 40, 90]))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs[len(docs) * 7 + 3] = " ".join(words)
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(df).collect()}
    assert got == _components(docs, 4, 85)


def test_no_linked_set_is_held_back():
    rng = np.random.default_rng(5)
    held = 0
    for percent in (80, 85):
        for _ in range(60):
            base = rng.choice(400, 120, replace=False)
            sets = [np.unique(np.r_[rng.choice(base, rng.integers(1, 120), replace=False), rng.choice(400, rng.integers(0, 12))]).astype(np.uint64) for _ in range(8)]
            sets += [np.unique(np.r_[s[: len(s) - len(s) // 12], [500 + i]]).astype(np.uint64) for i, s in enumerate(sets[:3])]
            rare = [s[: len(s) - jaccard.needed(len(s), percent) + jaccard.SHARED] for s in sets]
            classes = rng.integers(0, 9, len(sets))
            found = jaccard.may_link(classes, np.array([len(s) for s in sets]), np.array([len(r) for r in rare]), np.concatenate(rare), percent)
            for i, a in enumerate(sets):
                linked = [classes[i] != classes[j] and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) for j, b in enumerate(sets)]
                assert found[i] or not any(linked)
            held += (~found).sum()
    assert held > 0


def test_jaccard_on_odd_rows(spark, odd):
    rows = jaccard.similar_documents(odd).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == 12
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[6] == (0, 6)
    assert found[2] == found[None] == (found[1][0], 1) and found[3][1] == 1
    assert found[7] == (1, 7) and found[10] == (1, 9)
    assert jaccard.similar_documents(odd.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)]
    got = {r["node"]: r["class"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_tiles_cover_reordered_passages(spark, odd):
    item = [f"b{k}" for k in range(24)]
    docs = [(1, " ".join(["a", *item[12:], "then", *item[:12]])), (2, " ".join(item[:9])), (3, None), (4, "B0, " + " ".join(item[1:]).upper())]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x"), (9, "short one")], "item_id long, text string")
    rows = tiling.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in rows} == {(1, 7, 1.0), (4, 7, 1.0)}
    small = tiling.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, block_words=10).collect()
    assert sorted(small) == sorted(rows)
    assert tiling.without_benchmark(odd, benchmark).columns == odd.columns
    assert tiling.contaminated(odd, benchmark.limit(0)).count() == 0


PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain_personal(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 16 <= len(digits) <= 19 and personal.luhn(digits), 8 <= len(digits) <= 15)[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    parts = ["1", "2", "0", "255", "@", ".", "a", "-", " ", "+", "(", "4539148803436467"]  # made-up fragments
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(25))
        assert sorted(personal.base_spans(text)) == _plain_personal(text), text


def test_network_finds_held_out_spans_and_leaves_plain_text_alone(spark, documents, odd):
    tagger = personal.train(documents.where("doc_id % 2 = 0"))
    texts = [r["text"] for r in documents.where("doc_id % 2 = 1").select("text").collect()]
    results = personal.personal_spans(tagger, texts)
    raw = personal.tagged_spans(tagger, texts)
    base = [(k, s, e, spans) for (own, _), spans in zip(results, raw) for k, s, e in own]
    hit = sum(any(k == k2 and s < e2 and s2 < e for k2, s2, e2 in spans) for k, s, e, spans in base)
    assert hit >= 0.9 * len(base) > 0
    assert sum(len(every) - len(own) for own, every in results) <= 2
    assert len(personal.find_personal(odd, tagger).collect()) == 12
    masked = personal.mask_personal(spark.createDataFrame([(1, "mail a.b@c.org now"), (2, None)], "doc_id long, text string"), tagger)
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ["mail <email> now", None]


def test_network_finds_respelt_spans_and_no_plain_numbers(documents):
    tagger = personal.train(documents.where("doc_id % 2 = 0"))
    contexts = [r["text"][:150] for r in documents.where("doc_id % 2 = 1 and length(text) > 200").orderBy("doc_id").select("text").collect()]
    contexts = [c for c in contexts if not re.search("[0-9@]", c)][:20]
    # Made-up addresses and numbers.
    respelt = ["10[.]0[.]0[.]1", "192(.)168(.)7(.)20", "172 . 16 . 4 . 9", "01 23 45 67 89", "06.12.34.56.78", "912 345 678", "(212) 555-0187"]
    plain = ["2024-03-12", "12.03.2024", "12,345,678.90", "1990-1995", "0.12345678", "1, 2, 3, 4", "2024-03-12 10:30:15"]
    texts = lambda values: [f"{c} {v} {c}" for c in contexts for v in values]
    found = zip(respelt * len(contexts), personal.personal_spans(tagger, texts(respelt)))
    hits = Counter(value for value, (_, every) in found if every)
    assert sum(hits.values()) >= 0.8 * len(texts(respelt)) > 0, hits
    assert sum(bool(every) for _, every in personal.personal_spans(tagger, texts(plain))) <= 0.02 * len(texts(plain))


def test_masking_keeps_rows_and_other_columns(spark):
    # Made-up addresses; an untrained network that tags nothing leaves the fixed patterns alone.
    quiet = personal.Tagger(len(personal.KINDS) + 1)
    quiet.top["b"][0] = 100.0
    rows = [(1, "write to a.b@example.org today", "x"), (2, None, None), (3, "", "y"), (None, "no data", "z"), (1, "at 10.0.0.1", "x")] * 120
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_email string")
    out = personal.mask_personal(docs, quiet)
    assert out.columns == docs.columns
    want = {"write to a.b@example.org today": "write to <email> today", "at 10.0.0.1": "at <ip>"}
    assert Counter(map(tuple, out.collect())) == Counter((i, want.get(t, t), c) for i, t, c in rows)
    assert personal.mask_personal(docs.limit(0), quiet).count() == 0


def test_crf_decoding_equals_brute_force():
    from itertools import product

    tagger = Tagger(3, hidden=4, seed=3)
    tagger.top["t"] = np.random.default_rng(1).normal(0, 1, (3, 3)).astype(np.float32)
    x = np.random.default_rng(0).integers(1, 40, (6, 30)).astype(np.uint8)
    scores, _ = tagger.emissions(x)
    busy, tags, _ = tagger.decode(x)
    for column in range(x.shape[1]):
        best = max(product(range(3), repeat=6), key=lambda p: sum(scores[k, t, column] for k, t in enumerate(p)) + sum(tagger.top["t"][a, b] for a, b in zip(p, p[1:])))
        assert list(best) == (tags[:, list(busy).index(column)].tolist() if column in busy else [0] * 6)


def test_credentials_equal_plain_patterns_and_link_parts(spark, odd):
    key = "A1b2C3d4E5" * 4  # made up, as are all secrets below
    texts = {1: f"é AKIAABCDEFGH1234 then {key} at https://a.example/x", 2: f"only {key} and https://a.example/x", 3: "Token = 'abcdefgh' token=short " + "0f" * 20, 4: None}
    rows = {r["doc_id"]: r for r in credentials.find_credentials(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert rows[1]["spans"] == "access:2:18,secret:24:64,endpoint:68:87"
    assert rows[2]["spans"] == rows[4]["spans"] == ""
    assert (rows[3]["n_assign"], rows[3]["n_hex"]) == (1, 1)
    assert rows[3]["base_sha256"] == hashlib.sha256(b"assign:0:17,hex:31:71").hexdigest()
    assert credentials.find_credentials(odd).count() == 12


def test_repeated_words_equal_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 8)}
        assert quality.repeated_words(words) == len(covered)


def test_cutoffs_hold_their_risk():
    good, poor = np.zeros(201, int), np.zeros(201, int)
    good[:4] = [9000, 900, 60, 1]
    poor[50] = 40
    cutoff = quality.safe_cutoff(good, poor, 0.01, 0.01)
    assert 3 / 200 <= cutoff < 50 / 200
    assert quality.safe_cutoff(good // 1000, poor, 0.01, 0.01) == 2.0  # too few labels prove nothing
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_quality_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    rows = quality.quality_verdicts(odd, labels).collect()
    assert len(rows) == 12 and {r["kept"] for r in rows if r["doc_id"] in (4, 5, 6, 7, 9)} == {False}
    assert all(r["kept"] for r in rows if r["doc_id"] in (1, 2, 3))
    assert quality.reject_poor(odd, labels).columns == odd.columns
