"""Reading line-item fields out of JSON array text.

Line items are stored as JSON text.  ``from_json`` with a schema of string fields
parses each array once, on the executors, and returns every field as the text
that was sent: strings unchanged, numbers as written (``2.0`` stays ``2.0``).
A missing key and a JSON null both read as null; unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve keys of a line item, in the order of the stored history.
ITEM_FIELDS = (
    "line_item_id",
    "item_sku",
    "category",
    "brand",
    "supplier",
    "unit_price",
    "quantity",
    "fulfillment_center",
    "shipping_carrier",
    "item_status",
    "promo_code_applied",
    "return_reason",
)

ITEM_TEXT_SCHEMA = "array<struct<" + ",".join(f"{f}:string" for f in ITEM_FIELDS) + ">>"

PRICE_TYPE = "decimal(38,10)"

# Everything up to the next number outside strings, then that number.  Possessive
# groups keep the match from going back, so long texts cost one pass.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A private-use character, which stands on both sides of a marked number.
_MARK = "\uE000"


def mark_numbers(json_text: Column) -> Column:
    """JSON text whose numbers are strings between marks.

    Spark's JSON reader rewrites numbers when it returns them as text (``12.50``
    becomes ``12.5``) but leaves strings alone; ``unmark_numbers`` turns what it
    returned into the numbers as they were written.
    """
    return F.regexp_replace(json_text, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')


def unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_MARK}([0-9.eE+-]+){_MARK}"|{_MARK}([0-9.eE+-]+){_MARK}', "$1$2")


def items_as_text(json_text: Column | str) -> Column:
    """``array<struct<...string...>>`` of the item fields of a JSON array text."""
    col = F.col(json_text) if isinstance(json_text, str) else json_text
    return F.from_json(F.regexp_replace(col, _NEXT_NUMBER, '$1"$2"'), ITEM_TEXT_SCHEMA)


def price(text: Column | str) -> Column:
    """Price text as ``decimal(38,10)``; rounds half away from zero, bad text fails."""
    col = F.col(text) if isinstance(text, str) else text
    return col.cast(PRICE_TYPE)


def whole_quantity(text: Column | str) -> Column:
    """Quantity text as ``int``; ``2.0`` reads as 2.

    A fraction other than zero, text that is not a number or a value out of the
    integer range fails the job (ANSI casts and ``raise_error``) rather than
    being rounded or turned into null.
    """
    col = F.col(text) if isinstance(text, str) else text
    exact = col.cast(PRICE_TYPE)
    return (
        F.when(exact.isNull(), F.lit(None).cast("int"))
        .when(exact == F.floor(exact), exact.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("quantity is not a whole number: "), col)).cast("int"))
    )
