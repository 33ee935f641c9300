"""JSON documents as variants: exact parsing and the JSON kind of a value.

Validation works on ``VariantType`` values, not on typed ``from_json`` output:
a typed read turns ``5`` into ``"5"`` and a mistyped value into null, and
cannot tell a missing key from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Closing element appended after a document before parsing.  The parser stops
# at the end of the first complete JSON value and ignores what follows, so the
# document is parsed as the first element of a two-element array: any text
# after the document's value, a second value or a truncation changes the
# array and is caught.
DOCUMENT_END = "~ordergate:end-of-document:7f3a9c~"


def wrap_document(text: Column | str) -> Column:
    """The document parsed as the first element of ``[doc, sentinel]`` (null if that fails)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), col, F.lit('\n,"' + DOCUMENT_END + '"]')))


def unwrap_document(wrapped: Column) -> Column:
    """The document from ``wrap_document`` output when it was exactly one JSON value.

    ``wrapped`` should be a column computed once (a staged projection), since
    it is referenced several times here.
    """
    whole = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(DOCUMENT_END))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_document(text: Column | str) -> Column:
    """The document as a variant when the text is exactly one JSON value, else null.

    White space around the value is allowed; trailing text, a second value,
    truncation and ``NaN`` give null.
    """
    return unwrap_document(wrap_document(text))


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on parses objects that repeat a key; the last value counts.

    Such objects are valid JSON, but Spark refuses them unless told otherwise.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def with_document(df: DataFrame, text: str = "doc", out: str = "_v") -> DataFrame:
    """Add the parsed document as ``out``, parsing each text exactly once.

    Spark would inline a parse held in one projection into every later
    reference; binding it in a lambda over a one-element array evaluates it
    once per row.
    """
    closing = '\n,"' + DOCUMENT_END + '"]'
    wrapped = f"try_parse_json(concat('[', `{text}`, '{closing}'))"
    whole = (f"w IS NOT NULL AND try_variant_get(w, '$[1]', 'string') = '{DOCUMENT_END}' "
             f"AND try_variant_get(w, '$[2]', 'variant') IS NULL")
    parsed = f"element_at(transform(array({wrapped}), w -> CASE WHEN {whole} THEN try_variant_get(w, '$[0]', 'variant') END), 1)"
    return accept_repeated_keys(df).withColumn(out, F.expr(parsed))


def json_path(path: str, key: str) -> str:
    """Variant path of ``key`` under ``path``, quoting the key."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"{path}['{escaped}']"


def member(value: Column, key: str) -> Column:
    """Value of ``key`` in an object variant; SQL null when the key is missing."""
    return F.try_variant_get(value, json_path("$", key), "variant")


def kind_from_schema(schema: Column, value: Column) -> Column:
    """JSON kind from a value's ``schema_of_variant`` text (computed once, beforehand).

    Kinds: object, array, string, boolean, integer (a number with zero
    fraction, however written: ``2`` and ``2.0``), fraction (any other number)
    and null.  A missing value (SQL null) has no kind.
    """
    as_double = F.try_variant_get(value, "$", "double")
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") & schema.endswith(",0)"), F.lit("integer"))
        .when(schema.startswith("DECIMAL"), F.lit("fraction"))
        .when(schema.isin("DOUBLE", "FLOAT") & (as_double == F.rint(as_double)), F.lit("integer"))
        .when(schema.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .otherwise(F.lower(schema))
    )


def kind(value: Column) -> Column:
    """JSON kind of a variant (see ``kind_from_schema``).

    Objects and arrays are told by a cast, because their schema text is made from
    everything in them.  That of other values is bound once in a lambda, so
    ``schema_of_variant`` runs once per value however many branches test it.
    """
    by_schema = F.element_at(F.transform(F.array(F.schema_of_variant(value)), lambda s: kind_from_schema(s, value)), 1)
    return (
        F.when(F.try_variant_get(value, "$", "struct<none:boolean>").isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<boolean>").isNotNull(), "array")
        .otherwise(by_schema)
    )


def matches_type(k: Column, type_names: list[str]) -> Column:
    """Whether a kind satisfies any of the contract's type names."""
    allowed = set()
    for t in type_names:
        if t == "integer":
            allowed.add("integer")
        elif t == "number":
            allowed |= {"integer", "fraction"}
        else:
            allowed.add(t)
    return k.isin(*sorted(allowed))


def select_where(df: DataFrame, cond: Column, *cols: Column) -> DataFrame:
    """``df.where(cond).select(*cols)``, evaluating shared expressions once per row.

    Spark pushes a filter below the projection that feeds it, substituting the
    projected expressions, so a parse used by both the condition and the output
    would run twice (and below a repartition, on the scan's tasks).  Here each
    row becomes a one-element array holding the output row, or null when
    ``cond`` fails, unpacked with ``inline_outer``; a filter over generator
    output stays where it is.
    """
    marker = "_selected"
    row = F.when(cond, F.struct(F.lit(True).alias(marker), *cols))
    return df.select(F.inline_outer(F.array(row))).where(F.col(marker).isNotNull()).drop(marker)
