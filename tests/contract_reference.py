"""A plain-Python reading of the order contract, used to check the Spark checks row for row."""

from __future__ import annotations

import json
import math
import re


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "integer" if math.isfinite(v) and v == int(v) else "fraction"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _ok(kind, types):
    allowed = set()
    for t in types:
        allowed |= {"integer", "fraction"} if t == "number" else {t}
    return kind in allowed


def _strict_load(text):
    def pairs(ps):
        keys = [k for k, _ in ps]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(ps)

    def no_const(c):
        raise ValueError(c)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=no_const)


def violations(doc_text, rules):
    """Set of (path, rule) broken by one document under rules [(path, keyword, value)]."""
    try:
        doc = _strict_load(doc_text)
    except ValueError:
        return {("$", "parse")}
    out = set()

    def resolve(path):
        # Expand a rule path into (concrete path, value or MISSING) pairs.
        parts = re.findall(r"\.([^.\[]+)|(\[\*\])", path[1:])
        results = [("$", doc, True)]
        for key, star in parts:
            nxt = []
            for p, v, present in results:
                if not present:
                    continue
                if star:
                    if isinstance(v, list):
                        nxt += [(f"{p}[{i}]", e, True) for i, e in enumerate(v)]
                else:
                    if isinstance(v, dict):
                        nxt.append((f"{p}.{key}", v.get(key), key in v))
            results = nxt
        return results

    for path, keyword, value in rules:
        for p, v, present in resolve(path):
            if not present:
                continue
            if keyword == "type" and not _ok(_kind(v), value.split("|")):
                out.add((p, "type"))
            elif keyword == "required" and isinstance(v, dict) and value not in v:
                out.add((f"{p}.{value}", "required"))
            elif keyword == "minItems" and isinstance(v, list) and len(v) < int(value):
                out.add((p, "minItems"))
    return out
