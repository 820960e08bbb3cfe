"""Proofs of a Merkle manifest against a plain recursive tree, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sweepframe.llm.merkle_manifest import prove_rows, row_digest

ROWS = "doc_id long, lang string, text string, root double"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root over ``nodes`` and each one's siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, slot in enumerate(at):
            first = slot - slot % fanout
            paths[i].append((nodes[first:slot], nodes[slot + 1:first + fanout]))
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [slot // fanout for slot in at]
    return nodes[0], paths


@pytest.mark.parametrize("fanout,levels", [(2, 12), (2, 2), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    rows = [(i, [None, "", "de", "en", "é"][i % 7 % 5], None if i % 11 == 0 else f"ä {i}" * (i % 5), 1.0) for i in range(97)]
    rows += [(500, "lone", "only one", None), (None, "de", "no id", 1.0), (None, None, None, None), (3, "en", "twice", 2.0), (3, "en", "twice", 2.0)]
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    columns = ["doc_id", "lang", "text"]
    table = table.withColumn("leaf", row_digest(columns))
    table = table.withColumn("now", F.when(F.col("doc_id") % 4 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    found = prove_rows(table, "lang", ["doc_id"], found="now", fanout=fanout, levels=levels).collect()
    assert len(found) == len(rows)

    leaf = {r: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]]) for r in rows}
    trees = sorted({r[1] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    lower = {}
    for name in trees:
        own = sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, leaf[r]))
        lower[name] = own, *plain_tree([leaf[r] for r in own], fanout)
    root, above = plain_tree([lower[name][1] for name in trees], fanout)
    want = set()
    for name, rest in zip(trees, above):
        own, subroot, paths = lower[name]
        for row, path in zip(own, paths):
            folded = digest("changed") if (row[0] or 1) % 4 == 0 or row[0] == 0 else leaf[row]
            for left, right in path + rest:
                folded = digest(*left, folded, *right)
            proof = digest(*[node for left, right in path + rest for node in left + right])
            want.add((row[0], name, leaf[row], subroot, root, proof, folded, folded == root))
    assert {(r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found} == want


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], ROWS).withColumn("leaf", F.lit("x"))
    assert prove_rows(empty, "lang", ["doc_id"]).count() == 0
