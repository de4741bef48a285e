"""Schema inference over every document, against a brute-force fold in plain Python."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from tidemark.plans import flatten


def type_tree(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return {k: type_tree(x) for k, x in v.items()}
    out = None
    for x in v:
        out = merge(out, type_tree(x))
    return ["array", out]


def merge(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: merge(a.get(k), b.get(k)) for k in {**a, **b}}
    if isinstance(a, list) and isinstance(b, list):
        return ["array", merge(a[1], b[1])]
    if a == b:
        return a
    if {a, b} == {"bigint", "double"}:
        return "double"
    return "string"


def paths(tree, prefix=""):
    out = {}
    for k, t in tree.items():
        p = f"{prefix}.{k}" if prefix else k
        out.update(node(t, p))
    return out


def node(t, p):
    out = {}
    if isinstance(t, dict):
        out[p] = "struct"
        out.update(paths(t, p))
    elif isinstance(t, list):
        out[p] = "array"
        out.update(node(t[1], p + "[]"))
    else:
        out[p] = t or "string"
    return out


def test_inferred_paths_match_a_brute_force_fold(spark, tables_dir):
    got = {r["path"]: r["type"] for r in flatten.infer_release_schema(spark, tables_dir).collect()}
    tree = {}
    for text in pq.read_table(os.path.join(tables_dir, "release_log.parquet"), columns=["after"]).column(0).to_pylist():
        if text is None:
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if isinstance(doc, dict):
            tree = merge(tree, type_tree(doc))
    assert got == paths(tree)
