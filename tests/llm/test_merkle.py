"""The manifest against a tree built in plain Python over rows that the tests make up."""

from hashlib import sha256

import pytest

from sortfloor.llm import merkle

COLUMNS = ("doc_id", "lang", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node what stands before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest("".join(map(field, row)))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([leaf for *_, leaf in sorted(groups[n])]) for n in names}
    root, upper = plain_tree([trees[n][0] for n in names])
    return root, sorted((key if known else -1, leaf, trees[n][0], path + up)
                        for n, up in zip(names, upper) for (known, key, leaf), path in zip(sorted(groups[n]), trees[n][1]))


@pytest.mark.parametrize("sizes", [{"en": 1300, "é": 513, None: 70, "z": 1, "": 9}, {"en": 1, None: 1}, {"en": 1}, {str(i): 1 + i % 3 for i in range(600)}])
def test_proofs(spark, sizes):
    rows = [(i * 2000 + j, name, None if j % 50 == 7 else f"Tëxt {j}" * (j % 4)) for i, (name, n) in enumerate(sizes.items()) for j in range(n)]
    if sizes.get(None) == 70:  # a row without id, two equal ones, and a long text
        rows += [(None, "en", "x"), (5, "en", rows[5][2]), (9_000_000, "z", "Ab c" * 100_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, lang string, text string, place int").repartition(5)
    manifest = merkle.Manifest.build(docs, COLUMNS, "doc_id", "lang")
    root, want = plain_manifest(rows)
    found = manifest.proofs().collect()
    assert {r["root"] for r in found} == {root}
    assert sorted((-1 if r["key"] is None else r["key"], r["leaf"], r["subroot"], [tuple(s) for s in r["path"]]) for r in found) == want
    copy = docs.where("doc_id IS NULL OR doc_id != 2").selectExpr("doc_id", "lang", "CASE WHEN doc_id % 10 = 3 THEN lower(text) ELSE text END AS text")
    texts = {r[0]: r[2] for r in rows}
    for r in manifest.verify(copy).collect():
        text = texts[r["key"]]
        touched = r["key"] is not None and r["key"] % 10 == 3 and text is not None and text != text.lower()
        assert r["verified"] == (r["key"] != 2 and not touched) == (r["folded_root"] == root)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    manifest = merkle.Manifest.build(docs, COLUMNS, "doc_id", "lang")
    assert manifest.proofs().count() == 0 and manifest.top.roots().count() == 0
