"""The order contract as Spark checks over a table of documents.

The contract comes as rows ``(rule_id, path, keyword, value)`` with paths like
``$``, ``$.key``, ``$.a.b`` or ``$.line_items[*].key`` and the keywords
``type``, ``required``, ``minItems`` and ``format``.  The rules (a few dozen,
bounded by the contract, not the data) are read once on the driver and
compiled into one column expression: per document an array of
``(path, rule)`` violations.  Every document is checked in place on the
executors -- no shuffle, no Python -- and array elements are checked with
``transform``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.json_items import mark_numbers, unmark_numbers
from ordergate.functions.kinds import (
    DOCUMENT_END, accept_repeated_keys, member, select_where, with_document,
)

KEYWORDS = {"type", "required", "minItems", "format"}

VIOLATION = "struct<path:string,rule:string,null_value:boolean>"


class ContractError(ValueError):
    """Raised when a batch breaks the contract or the contract is not understood."""


@dataclass
class Node:
    """Rules at one path of the contract tree."""

    types: list[str] | None = None
    required: list[str] = field(default_factory=list)
    min_items: int | None = None
    formats: list[str] = field(default_factory=list)
    children: dict[str, "Node"] = field(default_factory=dict)
    items: "Node | None" = None


def _split_path(path: str) -> list[str]:
    if not path.startswith("$"):
        raise ContractError(f"unsupported path {path!r}")
    steps = []
    rest = path[1:]
    while rest:
        if rest.startswith("[*]"):
            steps.append("[*]")
            rest = rest[3:]
        elif rest.startswith("."):
            rest = rest[1:]
            end = len(rest)
            for stop in (".", "["):
                i = rest.find(stop)
                if i != -1:
                    end = min(end, i)
            steps.append(rest[:end])
            rest = rest[end:]
        else:
            raise ContractError(f"unsupported path {path!r}")
    return steps


def build_tree(rules: list[tuple[str, str, str]]) -> Node:
    """Contract tree from ``(path, keyword, value)`` rules; unknown keywords raise."""
    root = Node()
    for path, keyword, value in rules:
        if keyword not in KEYWORDS:
            raise ContractError(f"unsupported contract keyword {keyword!r} at {path}")
        node = root
        for step in _split_path(path):
            if step == "[*]":
                node.items = node.items or Node()
                node = node.items
            else:
                node = node.children.setdefault(step, Node())
        if keyword == "type":
            node.types = value.split("|")
        elif keyword == "required":
            node.required.append(value)
        elif keyword == "minItems":
            node.min_items = int(value)
        else:
            node.formats.append(value)
    return root


def load_rules(contract_rules: DataFrame) -> list[tuple[str, str, str]]:
    """The contract's rules, on the driver, in rule order."""
    return [(r["path"], r["keyword"], r["value"])
            for r in contract_rules.orderBy("rule_id").select("path", "keyword", "value").collect()]


# JSON Schema keywords that only describe a value.
ANNOTATIONS = {"$schema", "$id", "$comment", "title", "description", "default", "examples"}


def rules_from_schema(schema: dict, path: str = "$") -> list[tuple[str, str, str]]:
    """Rules ``(path, keyword, value)`` of a JSON Schema; a keyword that has no rule raises."""
    rules = []
    for keyword, value in schema.items():
        if keyword == "type":
            rules.append((path, "type", value if isinstance(value, str) else "|".join(value)))
        elif keyword == "required":
            rules += [(path, "required", key) for key in value]
        elif keyword in ("minItems", "format"):
            rules.append((path, keyword, str(value)))
        elif keyword == "properties":
            for key, child in value.items():
                if "." in key or "[" in key:
                    raise ContractError(f"unsupported key {key!r} at {path}")
                rules += rules_from_schema(child, f"{path}.{key}")
        elif keyword == "items" and isinstance(value, dict):
            rules += rules_from_schema(value, f"{path}[*]")
        elif keyword not in ANNOTATIONS and (keyword, value) != ("additionalProperties", True):
            raise ContractError(f"unsupported contract keyword {keyword!r} at {path}")
    return rules


def _v(path: Column, rule: str, null_value: Column | None = None) -> Column:
    flag = F.lit(False) if null_value is None else null_value
    return F.struct(path.alias("path"), F.lit(rule).alias("rule"), flag.alias("null_value"))


# True for a string that is not an RFC 3339 date-time (shape and calendar); {t} is its text.
RFC3339_INVALID_SQL = (
    "NOT ({t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\\\.[0-9]+)?([Zz]|[+-][0-9]{{2}}:[0-9]{{2}})\\\\z' "
    "AND try_to_timestamp(regexp_replace(substring({t}, 1, 19), '[Tt]', ' '), 'yyyy-MM-dd HH:mm:ss') IS NOT NULL "
    "AND coalesce(try_cast(regexp_extract({t}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 2) AS INT), 0) <= 23 "
    "AND coalesce(try_cast(regexp_extract({t}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 3) AS INT), 0) <= 59)"
)


def _path_text(steps: list[str]) -> str:
    return "$" + "".join("." + k for k in steps)


def _lit(text: str) -> str:
    """SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _key_path(base: str, steps: list[str]) -> str:
    for k in steps:
        if '"' in k or "\\" in k:
            raise ContractError(f"unsupported key name {k!r}")
        base += f'["{k}"]'
    return base


EMPTY = f"CAST(array() AS array<{VIOLATION}>)"


class _Names:
    """Fresh lambda variable names for generated SQL."""

    def __init__(self):
        self.n = 0

    def __call__(self, stem: str) -> str:
        self.n += 1
        return f"{stem}_{self.n}"


def _let(names: _Names, value: str, body) -> str:
    """Bind ``value`` once and evaluate ``body(var)``.

    Spark inlines projections into their consumers, which would repeat an
    expensive expression (a JSON parse) at every reference.  A lambda over a
    one-element array evaluates its argument once and gives the body a cheap
    variable instead.
    """
    var = names("b")
    return f"element_at(transform(array({value}), {var} -> {body(var)}), 1)"


def _kind_sql(schema: str, value: str) -> str:
    d = f"try_variant_get({value}, '$', 'double')"
    return (
        f"CASE WHEN {schema} IS NULL THEN CAST(NULL AS STRING) WHEN {schema} = 'VOID' THEN 'null' "
        f"WHEN startswith({schema}, 'OBJECT') THEN 'object' WHEN startswith({schema}, 'ARRAY') THEN 'array' "
        f"WHEN {schema} = 'STRING' THEN 'string' WHEN {schema} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {schema} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN 'integer' "
        f"WHEN startswith({schema}, 'DECIMAL') AND endswith({schema}, ',0)') THEN 'integer' "
        f"WHEN startswith({schema}, 'DECIMAL') THEN 'fraction' "
        f"WHEN {schema} IN ('DOUBLE', 'FLOAT') AND {d} = rint({d}) THEN 'integer' "
        f"WHEN {schema} IN ('DOUBLE', 'FLOAT') THEN 'fraction' ELSE lower({schema}) END"
    )


def _is_object(value: str) -> str:
    """Cheap test: the schema text of a nested value is made from everything in it."""
    return f"try_variant_get({value}, '$', 'struct<none:boolean>') IS NOT NULL"


def _elements(value: str, path: str = "$", type_name: str = "boolean") -> str:
    """The elements of an array, null for any other value; those that are not of the type are null."""
    return f"try_variant_get({value}, '{path}', 'array<{type_name}>')"


def _allowed(types: list[str]) -> str:
    allowed = set()
    for t in types:
        allowed |= {"integer", "fraction"} if t == "number" else {t}
    return ", ".join(_lit(a) for a in sorted(allowed))


def _viol(path: str, rule: str, null_value: str = "false") -> str:
    return f"named_struct('path', {path}, 'rule', {_lit(rule)}, 'null_value', {null_value})"


class CompiledContract:
    """The contract tree turned into one SQL expression per document.

    The document is parsed once; every path value, its ``schema_of_variant``
    and its kind are bound once with lambda "lets", and array elements are
    checked with ``transform``.  Everything runs on the executors in one
    projection -- no shuffle and no Python.  The expression is generated as
    SQL text, so building it costs one call into the JVM.
    """

    def __init__(self, rules: list[tuple[str, str, str]], check_formats: bool = False):
        self.tree = build_tree(rules)
        self.check_formats = check_formats
        self.nodes: list[tuple[list[str], Node]] = []
        self.items: list[tuple[int, Node, list[tuple[list[str], Node]]]] = []
        self._columns: dict[str, Column] = {}
        self._collect(self.tree, [])

    @staticmethod
    def _complete(node: Node) -> None:
        for key in node.required:
            node.children.setdefault(key, Node())

    def _collect(self, node: Node, steps: list[str]) -> None:
        self._complete(node)
        idx = len(self.nodes)
        self.nodes.append((steps, node))
        for key, child in node.children.items():
            self._collect(child, steps + [key])
        if node.items is not None:
            inner: list[tuple[list[str], Node]] = []
            self._collect_element(node.items, [], inner)
            self.items.append((idx, node.items, inner))

    def _collect_element(self, node: Node, steps: list[str], out: list) -> None:
        self._complete(node)
        if node.items is not None:
            raise ContractError("arrays nested inside array elements are not supported")
        out.append((steps, node))
        for key, child in node.children.items():
            self._collect_element(child, steps + [key], out)

    def _rules_for(self, node: Node, path: str, value: str, k: str, child_value) -> list[str]:
        parts = []
        if node.types is not None:
            is_null = f"({k} = 'null')"
            parts.append(f"CASE WHEN {value} IS NOT NULL AND NOT ({k} IN ({_allowed(node.types)})) "
                         f"THEN {_viol(path, 'type', is_null)} END")
        for key in node.required:
            key_path = f"concat({path}, {_lit('.' + key)})"
            parts.append(f"CASE WHEN {k} = 'object' AND {child_value(key)} IS NULL "
                         f"THEN {_viol(key_path, 'required')} END")
        if node.min_items is not None:
            size = f"array_size({_elements(value)})"
            parts.append(f"CASE WHEN {k} = 'array' AND {size} < {int(node.min_items)} "
                         f"THEN {_viol(path, 'minItems')} END")
        if self.check_formats:
            for fmt in node.formats:
                if fmt != "date-time":
                    raise ContractError(f"unsupported format {fmt!r}")
                text = f"try_variant_get({value}, '$', 'string')"
                parts.append(f"CASE WHEN {k} = 'string' AND {RFC3339_INVALID_SQL.format(t=text)} "
                             f"THEN {_viol(path, 'format')} END")
        return parts

    def _node_rules(self, names: _Names, nodes, path_of, value_of) -> str:
        index = {tuple(steps): i for i, (steps, _) in enumerate(nodes)}
        values = "named_struct(" + ", ".join(
            f"'x{i}', {value_of(steps)}" for i, (steps, _) in enumerate(nodes)) + ")"

        def with_kinds(x):
            def kind_of(value: str, node: Node) -> str:
                kind = _kind_sql(f"schema_of_variant({value})", value)
                if node.children:
                    return f"CASE WHEN {_is_object(value)} THEN 'object' ELSE {kind} END"
                if node.items is not None or node.min_items is not None:
                    return f"CASE WHEN {_elements(value)} IS NOT NULL THEN 'array' ELSE {kind} END"
                return kind

            kinds = "named_struct(" + ", ".join(f"'k{i}', {kind_of(f'{x}.x{i}', node)}" for i, (_, node) in enumerate(nodes)) + ")"

            def rules(k):
                parts = []
                for i, (steps, node) in enumerate(nodes):
                    parts.extend(self._rules_for(
                        node, path_of(steps), f"{x}.x{i}", f"{k}.k{i}",
                        lambda key, steps=steps: f"{x}.x{index[tuple(steps + [key])]}",
                    ))
                return f"CAST(array({', '.join(parts)}) AS array<{VIOLATION}>)" if parts else EMPTY

            return _let(names, kinds, rules)

        return _let(names, values, with_kinds)

    def _document_rules(self, names: _Names, v: str) -> str:
        def root_value(steps):
            return v if not steps else f"try_variant_get({v}, '{_key_path('$', steps)}', 'variant')"

        arrays = [self._node_rules(names, self.nodes, lambda steps: _lit(_path_text(steps)), root_value)]
        for parent, _, inner in self.items:
            base = _path_text(self.nodes[parent][0])
            elements = _elements(v, _key_path("$", self.nodes[parent][0]), "variant")
            e, pos = names("e"), names("i")
            prefix = f"concat({_lit(base + '[')}, CAST({pos} AS STRING), ']')"
            body = self._node_rules(
                names, inner,
                lambda steps: f"concat({prefix}, {_lit(''.join('.' + s for s in steps))})",
                lambda steps: e if not steps else f"try_variant_get({e}, '{_key_path('$', steps)}', 'variant')",
            )
            arrays.append(f"coalesce(flatten(transform({elements}, ({e}, {pos}) -> {body})), {EMPTY})")
        w = names("w")
        return f"filter(concat({', '.join(arrays)}), {w} -> {w} IS NOT NULL)"

    def _check(self, names: _Names, v: str) -> str:
        return (f"CASE WHEN {v} IS NULL THEN CAST(array({_viol(_lit('$'), 'parse')}) AS array<{VIOLATION}>) "
                f"ELSE {self._document_rules(names, v)} END")

    def of_parsed(self, value: str = "_v") -> Column:
        """Violations of a document that is parsed already; null counts as one that does not parse."""
        return F.expr(self._check(_Names(), f"`{value}`"))

    def _nulls(self, names: _Names, v: str) -> str:
        """Paths of the nulls in ``v`` whose type rule does not admit null; needs no value's kind."""
        def found(nodes, path_of, value_of) -> str:
            return "array(" + ", ".join(
                f"CASE WHEN is_variant_null({value_of(steps)}) THEN {path_of(steps)} END"
                for steps, node in nodes if node.types is not None and "null" not in node.types) + ")"

        def value(of: str, steps: list[str]) -> str:
            return f"try_variant_get({of}, '{_key_path('$', steps)}', 'variant')" if steps else of

        arrays = [found(self.nodes, lambda steps: _lit(_path_text(steps)), lambda steps: value(v, steps))]
        for parent, _, inner in self.items:
            base = _path_text(self.nodes[parent][0])
            elements = _elements(v, _key_path("$", self.nodes[parent][0]), "variant")
            e, pos = names("e"), names("i")
            body = found(inner, lambda steps: f"concat({_lit(base + '[')}, CAST({pos} AS STRING), {_lit(']' + ''.join('.' + s for s in steps))})",
                         lambda steps: value(e, steps))
            arrays.append(f"coalesce(flatten(transform({elements}, ({e}, {pos}) -> {body})), array())")
        return f"array_compact(concat({', '.join(f'CAST({a} AS array<string>)' for a in arrays)}))"

    def nulls(self, text: str) -> Column:
        """Paths at which the JSON ``text`` holds a null that the contract does not admit."""
        return F.expr(self.sql(f"`{text}`", self._nulls))

    def sql(self, text: str, check=None) -> str:
        """SQL for ``array<struct<path, rule, null_value>>`` of every violation of ``text``.

        A text that is not exactly one JSON value gives only ``('$', 'parse')``.
        ``check`` makes other SQL from the parsed document, which is null for such a text.
        """
        check = check or self._check
        names = _Names()
        closing = _lit('\n,"' + DOCUMENT_END + '"]')
        wrapped = f"try_parse_json(concat('[', {text}, {closing}))"

        def on_wrapped(w):
            whole = (f"{w} IS NOT NULL AND try_variant_get({w}, '$[1]', 'string') = {_lit(DOCUMENT_END)} "
                     f"AND try_variant_get({w}, '$[2]', 'variant') IS NULL")
            doc = f"CASE WHEN {whole} THEN try_variant_get({w}, '$[0]', 'variant') END"
            return _let(names, doc, lambda v: check(names, v))

        return _let(names, wrapped, on_wrapped)

    def column(self, text: Column | str = "doc") -> Column:
        name = text if isinstance(text, str) else None
        if name is None:
            raise ContractError("pass the document column by name")
        return F.expr(self.sql(f"`{name}`"))

    def violations(self, docs: DataFrame, text: str = "doc", out: str = "violations") -> DataFrame:
        """``docs`` plus ``out``, the violations of each document."""
        if text not in self._columns:
            self._columns[text] = self.column(text)
        return accept_repeated_keys(docs).withColumn(out, self._columns[text])


_COMPILED: dict = {}


def compiled(rules: list[tuple[str, str, str]], check_formats: bool = False) -> CompiledContract:
    """The compiled contract for these rules, built once per process."""
    key = (tuple(rules), check_formats)
    if key not in _COMPILED:
        _COMPILED[key] = CompiledContract(rules, check_formats)
    return _COMPILED[key]


def violation_rows(payloads: DataFrame, rules: list[tuple[str, str, str]], check_formats: bool = False) -> DataFrame:
    """``payload_id, path, rule, null_value`` for every violation."""
    checked = compiled(rules, check_formats).violations(payloads.select("payload_id", "doc"))
    # inline_outer, not inline: for a plain inline Spark infers a size(...) > 0
    # filter and pushes it below any exchange, running the whole check twice.
    # Every violation has a rule, so the outer row of a clean document is the
    # only one with a null rule.
    return checked.select("payload_id", F.inline_outer("violations")).where(F.col("rule").isNotNull())


def contract_violations(payloads: DataFrame, rules: list[tuple[str, str, str]], check_formats: bool = False) -> DataFrame:
    """One row per document, path and rule broken (``payload_id, path, rule``)."""
    return violation_rows(payloads, rules, check_formats).select("payload_id", "path", "rule")


def violations_by_arrival_day(payloads: DataFrame, rules: list[tuple[str, str, str]],
                               check_formats: bool = False) -> DataFrame:
    """Producer quality over time: per arrival day of the batch files and rule broken,
    the violations, the documents and files breaking it, and the day's documents.

    Columns ``arrival_date, rule, violation_count, broken_documents,
    broken_files, documents_received``; a day without violations has no row.
    Each document is checked once in place; the distinct counts are two-phase
    aggregates keyed first by (day, rule, document), so one busy day is spread
    over many tasks before its totals are merged.
    """
    day = F.to_date("received_at").alias("arrival_date")
    checked = compiled(rules, check_formats).violations(payloads.select("payload_id", "batch_file", day, "doc"))
    rows = (
        checked.select("payload_id", "batch_file", "arrival_date", F.inline_outer("violations"))
        .where(F.col("rule").isNotNull())
    )
    per_rule = rows.groupBy("arrival_date", "rule").agg(
        F.count(F.lit(1)).alias("violation_count"),
        F.countDistinct("payload_id").alias("broken_documents"),
        F.countDistinct("batch_file").alias("broken_files"),
    )
    received = payloads.groupBy(day).agg(F.count(F.lit(1)).alias("documents_received"))
    return per_rule.join(received, "arrival_date")


def violations_by(rule: str | None = None, path_prefix: str | None = None, exact_path: str | None = None):
    """Filter predicate over violation rows."""
    cond = F.lit(True)
    if rule is not None:
        cond = cond & (F.col("rule") == rule)
    if path_prefix is not None:
        cond = cond & F.col("path").startswith(path_prefix)
    if exact_path is not None:
        cond = cond & (F.col("path") == exact_path)
    return cond


def nullable_violations(payloads: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Type violations where the value is JSON null."""
    docs = accept_repeated_keys(payloads.select("payload_id", "doc"))
    found = docs.select("payload_id", F.explode_outer(compiled(rules).nulls("doc")).alias("path"))  # see violation_rows
    return found.where(F.col("path").isNotNull()).withColumn("rule", F.lit("type"))


def datetime_format_violations(payloads: DataFrame, path_key: str = "order_timestamp") -> DataFrame:
    """Documents whose order time is a string but not an RFC 3339 date-time."""
    df = with_document(payloads.select("payload_id", "doc"), "doc", "_v")
    df = df.select("payload_id", member(F.col("_v"), path_key).alias("_x"))
    text = F.try_variant_get(F.col("_x"), "$", "string")
    df = df.select("payload_id", (F.schema_of_variant("_x") == "STRING").alias("_str"), text.alias(path_key))
    return select_where(df, F.col("_str") & F.expr(RFC3339_INVALID_SQL.format(t=f"`{path_key}`")), F.col("payload_id"), F.col(path_key))


def gate_report(payloads: DataFrame, rules: list[tuple[str, str, str]], check_formats: bool = False) -> DataFrame:
    """Per batch file: documents, invalid documents and whether the file passes.

    Each document is judged in place (one scan); only a per-file count is
    shuffled, after a map-side partial aggregate.
    """
    return file_report(compiled(rules, check_formats).violations(payloads.select("batch_file", "doc")))


def file_report(checked: DataFrame) -> DataFrame:
    """Documents, invalid documents and the verdict per ``batch_file``, from each document's ``violations``."""
    return (
        checked.select("batch_file", (F.size("violations") > 0).alias("bad"))
        .groupBy("batch_file")
        .agg(F.count(F.lit(1)).alias("document_count"),
             F.count(F.when(F.col("bad"), 1)).alias("invalid_document_count"))
        .withColumn("passes", F.col("invalid_document_count") == 0)
    )


def enforce_gate(report: DataFrame) -> DataFrame:
    """Raise ``ContractError`` naming failing files once the whole report is computed."""
    failing = report.where(~F.col("passes")).select("batch_file", "invalid_document_count")
    # Only ten files are named; the total is counted on the executors, so the
    # number of failing files never decides what reaches the driver.
    first = failing.take(10)
    if first:
        shown = ", ".join(f"{r['batch_file']} ({r['invalid_document_count']} invalid)" for r in first)
        raise ContractError(f"{failing.count()} batch file(s) break the contract: {shown}")
    return report


def violation_report(violations: DataFrame) -> DataFrame:
    """Violations grouped by rule and by path with array positions written ``[*]``."""
    return (
        violations.withColumn("path", F.regexp_replace("path", r"\[\d+\]", "[*]"))
        .groupBy("path", "rule")
        .agg(F.count(F.lit(1)).alias("violation_count"), F.countDistinct("payload_id").alias("document_count"))
    )


def batch_scan(payloads: DataFrame) -> DataFrame:
    """Every inbound document with its file and position, whether it parses as one
    JSON object, and its number of distinct top-level keys (null when not)."""
    df = with_document(payloads.select("payload_id", "batch_file", "doc_index", "doc"), "doc", "_v")
    keys = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    df = df.select("payload_id", "batch_file", "doc_index", keys.alias("_m"))
    return df.select(
        "payload_id", "batch_file", "doc_index",
        F.col("_m").isNotNull().alias("parsed"),
        F.when(F.col("_m").isNotNull(), F.size("_m")).cast("int").alias("top_level_keys"),
    )


def nested_json_text(payloads: DataFrame, address: str = "shipping_address", items: str = "line_items") -> DataFrame:
    """For documents with an object address and an array of items, both as JSON text.

    The text comes from Spark's JSON reader (``from_json`` to a map of raw
    values), which keeps every field, nulls included, keys as sent, strings
    unchanged and numbers as written (``2.0`` stays a fraction).
    """
    docs = with_document(payloads.select("payload_id", "doc"), "doc", "_v")
    checks = docs.select(
        "payload_id", "doc",
        F.schema_of_variant(member(F.col("_v"), address)).alias("_a"),
        F.schema_of_variant(member(F.col("_v"), items)).alias("_i"),
        F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull().alias("_o"),
        F.from_json(mark_numbers(F.col("doc")), "map<string,string>").alias("_raw"),
    )
    ok = F.col("_o") & F.col("_a").startswith("OBJECT") & F.col("_i").startswith("ARRAY")
    raw = F.col("_raw")
    return select_where(checks, ok, F.col("payload_id"), unmark_numbers(raw[address]).alias("address_json"), unmark_numbers(raw[items]).alias("items_json"))
