import json
import os

import pyarrow.parquet as pq
import pytest
from contract_reference import violations as reference_violations

from pyspark.sql import functions as F

from ordergate.operators import contract
from ordergate.sources.tables import spread_scan


def _rules(spark, folder):
    return contract.load_rules(spark.read.parquet(f"{folder}/contract_rules.parquet"))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_violations_match_plain_reading_of_contract(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rules = _rules(spark, folder)
    payloads = spark.read.parquet(f"{folder}/order_payloads.parquet")
    got = {tuple(r) for r in contract.contract_violations(payloads, rules).collect()}
    table = pq.read_table(f"{folder}/order_payloads.parquet").to_pandas()
    expected = {(int(pid), p, r) for pid, doc in zip(table.payload_id, table.doc)
                for p, r in reference_violations(doc, rules)}
    assert got == expected


GOOD = {
    "event_id": "EVT-1", "order_id": "ORD-1", "customer_id": 7, "checkout_type": "guest",
    "device_type": "Web", "payment_gateway": "Card", "acquisition_channel": "Direct",
    "shipping_address": {"city": "A", "state": "B", "country": "C", "pin_code": "1"},
    "line_items": [{"line_item_id": "LI-1", "item_sku": "S", "unit_price": 1.5, "quantity": 2,
                    "promo_code_applied": None, "return_reason": None}],
    "order_timestamp": "2026-01-01T00:00:00Z",
}


def _doc(**changes):
    d = json.loads(json.dumps(GOOD))
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up documents for the test, each breaking (or keeping) one rule.
CASES = [
    (json.dumps(GOOD), set()),
    (json.dumps(GOOD) + " trailing", {("$", "parse")}),
    (json.dumps(GOOD)[:-5], {("$", "parse")}),
    (json.dumps(GOOD) + json.dumps(GOOD), {("$", "parse")}),
    ("[5]", {("$", "type")}),
    (_doc(customer_id="7"), {("$.customer_id", "type")}),
    (_doc(customer_id=True), {("$.customer_id", "type")}),
    (_doc(customer_id=7.0), set()),
    (_doc(customer_id=7.5), {("$.customer_id", "type")}),
    (_doc(customer_id=None), {("$.customer_id", "type")}),
    (_doc(customer_id=KeyError), {("$.customer_id", "required")}),
    (_doc(shipping_address="Main St"), {("$.shipping_address", "type")}),
    (_doc(shipping_address={"city": "A"}), {("$.shipping_address.state", "required"),
                                             ("$.shipping_address.country", "required"),
                                             ("$.shipping_address.pin_code", "required")}),
    (_doc(line_items=[]), {("$.line_items", "minItems")}),
    (_doc(line_items={}), {("$.line_items", "type")}),
    (_doc(line_items=[5]), {("$.line_items[0]", "type")}),
    (_doc(line_items=GOOD["line_items"] + [{"line_item_id": "LI-2", "item_sku": None, "unit_price": "1",
                                            "quantity": 2.0, "brand": None}]),
     {("$.line_items[1].item_sku", "type"), ("$.line_items[1].unit_price", "type"),
      ("$.line_items[1].brand", "type")}),
    (_doc(CouponCode="A", couponCode="B", note=None), set()),
]


def test_made_up_documents(spark):
    rules = _rules(spark, f"{os.environ["TEST_DATA_DIR"]}/sf0.01")
    docs = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(CASES)], "payload_id bigint, doc string")
    got = {}
    for r in contract.contract_violations(docs, rules).collect():
        got.setdefault(r["payload_id"], set()).add((r["path"], r["rule"]))
    for i, (doc, expected) in enumerate(CASES):
        assert got.get(i, set()) == expected, doc
        assert reference_violations(doc, rules) == expected


def test_unknown_keyword_is_refused():
    with pytest.raises(contract.ContractError):
        contract.build_tree([("$", "pattern", "x")])


def test_gate_raises_after_complete_report(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/order_payloads.parquet")
    report = contract.gate_report(payloads, _rules(spark, sf001))
    rows = report.collect()
    assert sum(r["document_count"] for r in rows) == payloads.count()
    assert any(not r["passes"] for r in rows)
    with pytest.raises(contract.ContractError):
        contract.enforce_gate(report)


def test_datetime_format(spark):
    # Made-up order times: RFC 3339 shapes and near misses.
    texts = ["2026-01-01T00:00:00Z", "2026-01-01t00:00:00.5z", "2026-01-01T00:00:00+05:30",
             "2026-01-01 00:00:00", "2026-02-30T00:00:00Z", "2026-01-01T25:00:00Z", "junk", "2026-01-01T00:00:00"]
    docs = spark.createDataFrame([(i, json.dumps({"order_timestamp": t})) for i, t in enumerate(texts)] +
                                 [(99, json.dumps({"order_timestamp": 5}))], "payload_id bigint, doc string")
    bad = {r["payload_id"] for r in contract.datetime_format_violations(docs).collect()}
    assert bad == {3, 4, 5, 6, 7}


def test_batch_scan(spark):
    docs = spark.createDataFrame(
        [(1, "f", 0, '{"a": 1, "b": 2}'), (2, "f", 1, '{"a": 1} x'), (3, "f", 2, "[1]"), (4, "f", 3, ' {"A":1,"a":2} ')],
        "payload_id bigint, batch_file string, doc_index int, doc string")
    got = {r["payload_id"]: (r["parsed"], r["top_level_keys"]) for r in contract.batch_scan(docs).collect()}
    assert got == {1: (True, 2), 2: (False, None), 3: (False, None), 4: (True, 2)}


def test_roundtrip_keeps_values(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/order_payloads.parquet")
    docs = {r["payload_id"]: r["doc"] for r in payloads.collect()}
    for r in contract.nested_json_text(payloads).collect():
        original = json.loads(docs[r["payload_id"]])
        assert json.loads(r["address_json"]) == original["shipping_address"]
        assert json.loads(r["items_json"]) == original["line_items"]


def test_check_is_not_pushed_below_the_spread(spark):
    rules = _rules(spark, f"{os.environ["TEST_DATA_DIR"]}/sf0.01")
    docs = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(CASES)], "payload_id bigint, doc string")
    rows = contract.contract_violations(spread_scan(docs.coalesce(1), 4), rules)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("size(" in line for line in filters)
    assert rows.count() == sum(len(expected) for _, expected in CASES)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_violations_by_arrival_day_match_plain_reading(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rules = _rules(spark, folder)
    payloads = spark.read.parquet(f"{folder}/order_payloads.parquet")
    got = {(r["arrival_date"], r["rule"]): tuple(r)[2:]
           for r in contract.violations_by_arrival_day(payloads, rules).collect()}
    table = pq.read_table(f"{folder}/order_payloads.parquet").to_pandas()
    received, stats = {}, {}
    for pid, file, at, doc in zip(table.payload_id, table.batch_file, table.received_at, table.doc):
        day = at.date()
        received[day] = received.get(day, 0) + 1
        for _, rule in reference_violations(doc, rules):
            n, docs, files = stats.setdefault((day, rule), [0, set(), set()])
            stats[(day, rule)][0] = n + 1
            docs.add(pid)
            files.add(file)
    expected = {key: (n, len(docs), len(files), received[key[0]]) for key, (n, docs, files) in stats.items()}
    assert got == expected


def test_select_where_keeps_selected_rows_with_null_outputs(spark):
    from pyspark.sql import functions as F

    from ordergate.functions.kinds import select_where

    df = spark.createDataFrame([(1, None), (2, "b"), (3, None), (None, "d")], "k int, v string")
    got = select_where(df, F.col("k") != 2, F.col("k"), F.col("v").alias("value"))
    assert got.columns == ["k", "value"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, None), (3, None)]


def test_kinds_of_nested_values(spark):
    """Made-up documents with every kind of value where an object and an array of objects belong."""
    from ordergate.functions.kinds import kind

    rules = contract.rules_from_schema({"type": "object", "properties": {
        "a": {"type": "object", "required": ["none"], "properties": {"none": {"type": "boolean"}}},
        "b": {"type": "array", "minItems": 2, "items": {"type": "object", "properties": {"k": {"type": "string"}}}}}})
    values = {"{}": "object", '{"none": 1}': "object", "[]": "array", "[5, null]": "array", '[{"k": "x"}, {"k": null}]': "array",
              "null": "null", "true": "boolean", '"{}"': "string", "2.0": "integer", "2.5": "fraction"}
    docs = spark.createDataFrame([(i, f'{{"a": {v}, "b": {v}}}', v) for i, v in enumerate(values)], "payload_id bigint, doc string, v string")
    assert {r["v"]: r["k"] for r in docs.select("v", kind(F.parse_json("v")).alias("k")).collect()} == values
    got = {v: set() for v in values}
    for r in contract.contract_violations(docs, rules).join(docs, "payload_id").collect():
        got[r["v"]].add((r["path"], r["rule"]))
    neither = {("$.a", "type"), ("$.b", "type")}
    assert got == dict.fromkeys(values, neither) | {
        "{}": {("$.a.none", "required"), ("$.b", "type")}, '{"none": 1}': {("$.a.none", "type"), ("$.b", "type")},
        "[]": {("$.a", "type"), ("$.b", "minItems")}, "[5, null]": {("$.a", "type"), ("$.b[0]", "type"), ("$.b[1]", "type")},
        '[{"k": "x"}, {"k": null}]': {("$.a", "type"), ("$.b[1].k", "type")}}


def test_null_violations_match_those_of_the_whole_contract(spark):
    """Also where the document, an element or a nested object is null itself."""
    rules = _rules(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    texts = [d for d, _ in CASES] + ["null", "[null]", _doc(line_items=None), _doc(line_items=[None, {"line_item_id": None}]), _doc(shipping_address={"city": None}), "{", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "payload_id bigint, doc string")
    whole = contract.violation_rows(docs, rules).where("rule = 'type' AND null_value").select("payload_id", "path", "rule")
    nulls = contract.nullable_violations(docs, rules)
    assert sorted(nulls.collect()) == sorted(whole.collect()) and whole.count() > 6
    assert "schema_of_variant" not in nulls._jdf.queryExecution().toString().lower()  # kinds cost most of the whole check
