"""Merkle proofs against a brute-force version, level by level. All rows here are made up."""

import hashlib

from lendwatch.llm.manifest import verify_rows

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, arrived string, place long, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbs(hashes):
    """The root, and for each leaf its siblings (before, after) per level."""
    paths, members = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        for at in range(0, len(hashes), 3):
            for k, own in enumerate(members[at : at + 3]):
                for i in own:
                    paths[i].append(("".join(hashes[at : at + k]), "".join(hashes[at + k + 1 : at + 3])))
        members = [sum(members[at : at + 3], []) for at in range(0, len(hashes), 3)]
        hashes = [sha("".join(hashes[at : at + 3])) for at in range(0, len(hashes), 3)]
    return hashes[0], paths


def plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climbs([leaf(r[:5]) for r in groups[g]]) for g in names]
    root, tops = climbs([sub for sub, _ in trees])
    out = []
    for name, (sub, paths), top in zip(names, trees, tops):
        for row, path in zip(groups[name], paths):
            folded = leaf((*row[:4], row[5]))
            for before, after in path + top:
                folded = sha(before + folded + after)
            out.append((row[0], leaf(row[:5]), sub, root, sha("".join(b + a for b, a in path + top)), folded, folded == root))
    return out


def check(spark, rows):
    got = [tuple(r) for r in verify_rows(spark.createDataFrame(rows, FIELDS), {"text": "arrived"}).collect()]
    assert sorted(got, key=str) == sorted(plain(rows) if rows else [], key=str)
    return got


def test_equals_brute_force(spark):
    sizes = {None: 1, "": 2, "a": 31, "é": 27, "z": 1, "b": 10}
    rows = [(k * 10 + len(source or ""), source, None if k % 4 else "en", k, f"text\n{k}", f"text{k}" if k % 3 == 0 else f"text\n{k}", 7, "x") for source, n in sizes.items() for k in range(n)]
    rows += [(None, "a", None, None, None, None, 7, "x"), (5, "a", "de", 1, "again", "again", 7, "x"), (5, "a", "de", 1, "again", "again", 7, "x"), (5, "a", "de", 1, "", None, 7, "x")]
    got = check(spark, rows)
    assert 0 < sum(r[-1] for r in got) < len(rows)


def test_small_tables(spark):
    assert check(spark, []) == []
    (only,) = check(spark, [(1, "a", "en", 3, "one", "one", 0, "")])
    assert only[1] == only[2] == only[3] == only[5] and only[-1]
    assert not check(spark, [(1, "a", "en", 3, "one", "two", 0, "")])[0][-1]
    check(spark, [(1, "a", "en", 3, "one", "one", 0, ""), (2, "a", "en", 3, "two", "", 0, "")])
    check(spark, [(1, "a", "en", 3, "one", "one", 0, ""), (2, "b", "en", 3, "two", "", 0, "")])
