"""The hash tree against a plain recursive version."""

import hashlib

import pytest

from spendlens.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return digest(*told)


def climb(nodes):
    """The root of ``nodes`` and each one's path, as (before, after) digests."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf_at in below[i]:
                    paths[leaf_at].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, below = [digest(*nodes[r[0] : r[-1] + 1]) for r in runs], [[x for i in r for x in below[i]] for r in runs]
    return (nodes[0] if nodes else None), paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_tree(spark, monkeypatch, levels):
    """Made-up rows of a large source, small ones, one without a name and one of a single row."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, ["big", "big", "big", None, "", "é", "b"][i % 7] if i != 300 else "one", None, i if i % 2 else None, f"text\n{i}") for i in range(301)]
    rows += [(None, "b", "en", 1, None), (5, "big", "fr", 2, "again"), (5, "big", "fr", 2, "again")]
    rows = [(*r, (r[4] or "").replace("\n", "") or None, "x") for r in rows]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string, block string").repartition(5)
    got = manifest.build_manifest(table, received={"text": "received"})
    got = got.withColumn("folded", manifest.folded_root(got["leaf"], got["path"])).withColumn("tampered", manifest.folded_root(got["received_leaf"], got["path"]))
    got = got.withColumn("proof", manifest.path_digest(got["path"])).collect()

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((-1 if r[0] is None else r[0], leaf(*r[:5]), leaf(*r[:4], r[5])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(groups[s]), *climb([x[1] for x in sorted(groups[s])])) for s in names}
    root, upper = climb([trees[s][1] for s in names])
    want = []
    for s, above in zip(names, upper):
        leaves, subroot, paths = trees[s]
        for (doc, own, received), path in zip(leaves, paths):
            folded = received
            for before, after in path + above:
                folded = digest(before, folded, after)
            want.append((doc, own, subroot, root, digest(*[b + a for b, a in path + above]), root, folded))
    have = [(-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded, r.tampered) for r in got]
    assert sorted(have) == sorted(want)
    assert sum(h[6] != root for h in have) == 301


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    (only,) = manifest.build_manifest(table).collect()
    assert only.leaf == only.subroot == only.root == leaf(1, None, None, None, None) and only.path == []
    assert manifest.build_manifest(table.limit(0)).count() == 0
