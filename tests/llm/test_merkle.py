"""The Merkle manifest against a plain one over small tables."""

from __future__ import annotations

import hashlib

import pytest

from netkpi.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, digest int, arrived string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    fields = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over `nodes`, and each node's siblings, level by level, as (left, right)."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for i in range(len(run)):
                for leaf in under[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(sha("".join(run)))
            covered.append(sum(under[start : start + 8], []))
        nodes, under = above, covered
    return nodes[0], paths


def plain_report(rows: list[dict]) -> set[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs]
    climbed = [climb([leaf_of(r) for r in group]) for group in groups]
    root, upper = climb([subroot for subroot, _ in climbed])
    report = set()
    for group, (subroot, paths), above in zip(groups, climbed, upper):
        for row, path in zip(group, paths):
            path = path + above
            node = leaf_of(row | {"text": row["arrived"]})
            for left, right in path:
                node = sha(left + node + right)
            proof = sha("".join(left + right for left, right in path))
            report.add((row["doc_id"], leaf_of(row), subroot, root, proof, node, node == root))
    return report


def table(spark, rows: list[dict]):
    return spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x", 1, r.get("arrived")) for r in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8}, {"en": 600, "": 65, "É": 2, "Z": 64, None: 1}, {str(i): 2 for i in range(9)}])
def test_report_equals_a_plain_tree(spark, sizes):
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            doc_id += 7
            text = (None, "", "Some Words", "some words", "ÄÖ")[i % 5]
            rows.append({"doc_id": doc_id, "text": text, "lang": lang, "source": None if i % 4 else "a:b", "n_chars": i if i % 3 else None})
            # Some texts arrive changed or not at all.
            rows[-1]["arrived"] = ("changed", None, text)[min(doc_id % 4, 2)]
    report = merkle.check_received(table(spark, rows).repartition(3), "arrived")
    assert report.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = [tuple(r) for r in report.collect()]
    assert len(found) == len(rows)
    assert set(found) == plain_report(rows)


def test_empty_table_and_repeated_records(spark):
    assert merkle.check_received(table(spark, []), "arrived").collect() == []
    row = {"doc_id": 5, "text": "Long words " * 50_000, "lang": "en", "source": "s", "n_chars": 1}
    twice = merkle.document_manifest(table(spark, [row, row, row | {"doc_id": None}])).collect()
    assert len(twice) == 3 and len({r.root for r in twice}) == 1
    assert [r.doc_id for r in twice].count(5) == 2


def test_paths_prove_records(spark):
    rows = [{"doc_id": i, "text": f"text {i}", "lang": "en", "source": "s", "n_chars": 6} for i in range(20)]
    for found in merkle.document_manifest(table(spark, rows)).collect():
        node = found.leaf
        for beside in found.path:
            node = sha(beside.left + node + beside.right)
        assert node == found.root
