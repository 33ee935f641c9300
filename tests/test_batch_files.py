"""A folder of made-up batch files, judged by a contract given as a JSON Schema."""

import os
import tempfile

import pytest

from ordergate.operators import contract

SCHEMA = {
    "$schema": "http://json-schema.org/draft-07/schema#", "type": "object", "required": ["order_id", "items"],
    "properties": {
        "order_id": {"type": "string"},
        "note": {"type": ["string", "null"]},
        "items": {"type": "array", "minItems": 1, "items": {"type": "object", "required": ["price"], "properties": {"price": {"type": "number"}}}},
    },
    "additionalProperties": True,
}

FILES = {  # text, its documents, and how many of them break the contract
    "good.json": ('[{"order_id": "A", "items": [{"price": 12.50}]},\n {"order_id": "B", "note": null, "items": [{"price": 1}]}]',
                  ['{"order_id":"A","items":[{"price":12.50}]}', '{"order_id":"B","note":null,"items":[{"price":1}]}'], 0),
    "wrong.json": ('[{"order_id": 7, "items": []}, {"order_id": "C", "items": [{"price": 2}]}]',
                   ['{"order_id":7,"items":[]}', '{"order_id":"C","items":[{"price":2}]}'], 1),
    "quoted.json": (r'["{\"order_id\": \"D\", \"items\": [{\"price\": 3}]}"]', [r'"{\"order_id\": \"D\", \"items\": [{\"price\": 3}]}"'], 1),
    "cut.json": ('[{"order_id": "E", "ite', ['[{"order_id": "E", "ite'], 1),
    "null.json": ("[null]", ["null"], 1),
    "none.json": ("[]", [], 0),
}


def test_schema_keywords_without_a_rule_are_refused():
    for schema in ({"maxItems": 3}, {"additionalProperties": False}, {"properties": {"a": {"enum": [1]}}}, {"items": [{"type": "string"}]}):
        with pytest.raises(contract.ContractError):
            contract.rules_from_schema(schema)
