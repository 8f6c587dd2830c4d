import hashlib

import pytest

from cellvet.llm.manifest import build_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(hashes):
    """The root, and for each leaf the hashes before and after its nodes on the way up."""
    paths, held = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + 16, len(hashes))) for a in range(0, len(hashes), 16)]
        for run in runs:
            for at in run:
                for leaf in held[at]:
                    paths[leaf].append(("".join(hashes[run[0] : at]), "".join(hashes[at + 1 : run[-1] + 1])))
        held = [[leaf for at in run for leaf in held[at]] for run in runs]
        hashes = [sha(*hashes[run[0] : run[-1] + 1]) for run in runs]
    return hashes[0], paths


@pytest.mark.parametrize("spread", [1, 40_000, 1 << 45])  # ids in one bitmap, in several, in several directories
def test_proofs_match_a_tree_built_by_hand(spark, spread):
    groups = ["b", None, "é", "", "a"] + [f"g{i}" for i in range(14)]
    sizes = [300, 17, 16, 1, 2] + [1] * 14
    rows = [((7 * i - 40) * spread, g, None if i % 5 == 0 else f"text {i} of {g}") for g, n in zip(groups, sizes) for i in range(n)]
    received = [(*r, "forged" if r[0] % 3 == 1 else r[2]) for r in rows]
    frame = spark.createDataFrame(received, "id long, source string, text string, arrived string").repartition(5)
    manifest = build_manifest(frame, "id", "source", ["id", "source", "text"], received={"text": "arrived"})
    by_group = {g: sorted((r for r in received if r[1] == g), key=lambda r: r[0]) for g in groups}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([row_hash(r[:3]) for r in by_group[g]]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    want = set()
    for g, top in zip(order, tops):
        for r, path in zip(by_group[g], trees[g][1]):
            folded = row_hash((r[0], r[1], r[3]))
            for before, after in path + top:
                folded = sha(before, folded, after)
            proof = sha(*[b + a for b, a in path + top])
            want.add((r[0], row_hash(r[:3]), trees[g][0], proof, folded, r[2] == r[3]))
    assert manifest.root == root
    assert {tuple(r) for r in manifest.proofs.collect()} == want


def test_manifest_of_odd_rows(spark, odd_docs):
    manifest = build_manifest(odd_docs, "doc_id", "source", ["doc_id", "text"])
    rows = manifest.proofs.collect()
    assert all(r.verified for r in rows) and len(rows) == odd_docs.distinct().count()
    assert manifest.root == build_manifest(odd_docs.repartition(3), "doc_id", "source", ["doc_id", "text"]).root
    changed = build_manifest(odd_docs.where("text is not null"), "doc_id", "source", ["doc_id", "text"])
    assert changed.root != manifest.root
    none = build_manifest(odd_docs.where("false"), "doc_id", "source", ["doc_id", "text"])
    assert none.root == sha() and none.proofs.count() == 0 and none.proofs.columns == manifest.proofs.columns
