"""The manifest against a plain recursive tree, on sources of many sizes."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chatlake.llm.manifest import LEAF_COLUMNS, check_against_manifest, leaf_hash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, subroot string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)


def climb(nodes):
    """The last node, and for each node the (slot, run) pairs on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at):
            path.append((i % 16, runs[i // 16]))
        at, nodes = [i // 16 for i in at], [digest(r) for r in runs]
    return nodes[0], paths


def plain_manifest(rows, changed):
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([plain_leaf(r) for r in sorted(by_source[s], key=lambda r: r["doc_id"])]) for s in order]
    root, above = climb([t[0] for t in trees])
    out = {}
    for s, (subroot, paths), upper in zip(order, trees, above):
        for r, path in zip(sorted(by_source[s], key=lambda r: r["doc_id"]), paths):
            folded, proof = plain_leaf(r | {"text": changed(r)}), []
            for slot, run in [*path, *upper]:
                proof += run[:slot] + run[slot + 1:]
                folded = digest(run[:slot] + [folded] + run[slot + 1:])
            out[r["doc_id"]] = (plain_leaf(r), subroot, root, digest(proof), folded, folded == root)
    return out


def checked(rows, spark, height=3):
    docs = spark.createDataFrame([tuple(r.get(c) for c in ("doc_id", "text", "lang", "source", "n_chars", "leaf", "subroot")) for r in rows], SCHEMA)
    columns = [F.col(c) for c in LEAF_COLUMNS]
    changed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    return check_against_manifest(docs.select("doc_id", "source", leaf_hash(columns).alias("leaf"),
                                              leaf_hash([*columns[:-1], changed]).alias("candidate")), height)


def made_up_rows(sizes):
    rng = random.Random(2)
    ids = rng.sample(range(10 ** 6), sum(sizes.values()))
    return [{"doc_id": ids.pop(), "text": rng.choice([None, "", "é a", f"text {i}", "ABC"]), "lang": rng.choice([None, "en"]),
             "source": s, "n_chars": rng.choice([None, i])} for s, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize(("sizes", "height"), [
    ({None: 1, "é": 2, "a": 16, "b": 17, "Z": 300, "": 1, **{f"s{i}": 1 for i in range(20)}}, 3),
    ({None: 40, "a": 700, "b": 1, **{f"s{i}": 2 for i in range(40)}}, 1),
    ({"alone": 1}, 3)])
def test_tree_proofs_and_folded_roots(spark, sizes, height):
    # low blocks stand for large tables: several tables on top of each other
    rows = made_up_rows(sizes)
    want = plain_manifest(rows, lambda r: r["text"].upper() if r["text"] and r["doc_id"] % 3 == 0 else r["text"])
    got = {r.doc_id: tuple(r)[1:] for r in checked(rows, spark, height).collect()}
    assert got == want


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [{"doc_id": 1, "text": "a"}] * 20 + [{"doc_id": None, "text": "b"}, {"doc_id": None, "text": None}]
    got = checked(rows, spark).collect()
    assert len(got) == len(rows) and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert checked([], spark).collect() == []
