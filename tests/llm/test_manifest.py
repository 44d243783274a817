"""Hash trees and proofs against a plain recursion, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from creditflow.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(leaves):
    """The root and, for each leaf, its siblings."""
    proofs, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for proof, i in zip(proofs, at):
            proof += row[i ^ 1: (i ^ 1) + 1]
        at, row = [i // 2 for i in at], [digest(*row[i: i + 2]) for i in range(0, len(row), 2)]
    return row[0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs(spark, levels, monkeypatch):
    monkeypatch.setattr(manifest.build_trees, "__defaults__", (levels,))
    sizes = {None: 1, "de": 37, "en": 64, "x": 2, "z": 5, "é": 1}
    rows = [(n, lang, f"text {n}" if n % 5 else None, 1, 2) for lang, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree int, place int").repartition(3)
    leaves = docs.select("*", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = manifest.prove_rows(leaves, "lang", "doc_id").select(
        "*", manifest.proof_digest(F.col("steps")).alias("proof"), manifest.fold_proof(F.col("leaf"), F.col("steps")).alias("folded"),
        manifest.fold_proof(F.sha2("leaf", 256), F.col("steps")).alias("altered")).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {lang: root_and_proofs([digest(value(r[0]), value(r[2])) for r in rows if r[1] == lang]) for lang in sizes}
    root, ends = root_and_proofs([tree for tree, _ in trees.values()])
    assert len(found) == len(rows)
    for r in found:
        subroot, proofs = trees[r.lang]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root) and r.altered != root
        assert r.proof == digest(*proofs[r.doc_id], *ends[list(sizes).index(r.lang)])


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "aa"), (1, "a", "aa"), (None, "a", "bb")], "doc_id long, lang string, leaf string")
    found = manifest.prove_rows(docs, "lang", "doc_id").withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("steps")))
    assert found.where("folded = root").count() == 3
    assert manifest.prove_rows(docs.limit(0), "lang", "doc_id").count() == 0
