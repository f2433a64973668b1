"""Parsing of exchange-feed JSON trade messages.

A well-formed trade message is one JSON object holding ``s`` (a string),
``p`` and ``q`` (decimal numbers, as JSON strings or numbers; sign and
exponent allowed) and ``E`` (a JSON integer, epoch milliseconds).  Keys are
case-sensitive and others are ignored.  Text is parsed once into a variant,
so malformed JSON, missing keys and wrongly typed values are told apart
without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)  # years 1 to 9999
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _decimal_text(v: Column) -> Column:
    """Text of a decimal number given as a JSON string or number, else null.

    A JSON number renders as decimal text, so one pattern check covers both
    forms; booleans, objects and arrays render as text that fails it.
    """
    text = F.try_variant_get(v, "$", "string")
    return F.when(text.rlike(DECIMAL_TEXT), text)


def _whole_part(text: Column) -> Column:
    """A decimal number's digits before the point, which an exponent moves, as a BIGINT; null if too large."""
    part = lambda i: F.regexp_extract(text, r"^([+-]?)([0-9]*)[.]?([0-9]*)[eE]([+-]?[0-9]+)$", i)
    digits = F.concat(part(2), part(3))
    beyond = F.when(part(4).startswith("-"), F.lit(-10 ** 9)).otherwise(F.lit(10 ** 9))
    point = F.char_length(part(2)) + F.greatest(F.lit(-10 ** 9), F.least(F.lit(10 ** 9), F.coalesce(part(4).try_cast("int"), beyond)))
    # Twenty zeros more than there are digits overflow as surely as any larger number.
    size = F.least(F.greatest(point, F.lit(0)), F.char_length(digits) + 20)
    moved = F.when(size > F.char_length(digits), F.rpad(digits, size, F.lit("0"))).otherwise(F.substring(digits, F.lit(1), size))
    return F.concat(part(1), F.lit("0"), F.ltrim(moved, F.lit("0"))).try_cast("decimal(38,0)").try_cast("long")


def parse_trade(value: Column | str, with_id: bool = False) -> Column:
    """Struct of the trade fields read from a feed message, plus ``reason``.

    Fields: ticker, price, size, timestamp, quantity (q as a double), and
    reason (null for a well-formed trade, else invalid_json, missing_field or
    bad_field).  Size is q truncated toward zero.  ``with_id`` adds trade_id: ``t``
    if it is a JSON integer of 64 bits, else null.
    """
    text = F.col(value) if isinstance(value, str) else value
    v = F.try_parse_json(text)
    # The parser ignores text after the object; as a list, the message must have one element.
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    # Text that closes the list itself would pass, but then it can't be the end of an object too.
    one = one & (~F.contains(text, F.lit("]")) | F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull())
    vs, vp, vq, ve = (F.variant_get(v, f"$.{k}", "variant") for k in ("s", "p", "q", "E"))
    ts_, te = _type(vs), _type(ve)
    p_text, q_text = _decimal_text(vp), _decimal_text(vq)
    price = p_text.try_cast("double")
    # Without an exponent, the digits after the point go before any number is rounded.
    whole = F.regexp_replace(q_text, r"^([+-]?)([0-9]*)[.][0-9]*$", "$10$2")
    size = F.when(q_text.rlike("[eE]"), F.element_at(F.transform(F.array(q_text), _whole_part), 1)).otherwise(
        F.coalesce(whole.try_cast("decimal(38,18)").try_cast("long"), whole.try_cast("double").try_cast("long")))
    epoch = F.when(te.isin(*INTEGER_TYPES), F.try_variant_get(ve, "$", "long"))
    millis = F.when(epoch.between(*EPOCH_MILLIS), epoch)
    missing = vs.isNull() | vp.isNull() | vq.isNull() | ve.isNull()
    reason = (F.when(v.isNull() | ~F.coalesce(one, F.lit(False)), F.lit("invalid_json"))
              .when(missing, F.lit("missing_field"))
              .when((ts_ != "STRING") | price.isNull() | size.isNull() | millis.isNull(),
                    F.lit("bad_field")))
    vt = F.variant_get(v, "$.t", "variant")
    identity = [F.when(_type(vt).isin(*INTEGER_TYPES), F.try_variant_get(vt, "$", "long")).alias("trade_id")]
    return F.struct(
        *(identity if with_id else []),
        F.try_variant_get(vs, "$", "string").alias("ticker"),
        price.alias("price"),
        size.alias("size"),
        F.timestamp_millis(millis).alias("timestamp"),
        q_text.try_cast("double").alias("quantity"),
        reason.alias("reason"))
