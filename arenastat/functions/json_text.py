"""Column expressions that read JSON documents held as strings.

All of them are built-in Spark expressions (``from_json``, higher-order array
functions, regular expressions), so they run inside whole-stage code generation with no
Python worker.

Value text: numbers are quoted before parsing, so their text survives as written (``1e3``,
``12.50``, ``-0``); a JSON string's text is its content.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key with its colon, then a number literal that ends the entry.
# Possessive quantifiers keep the match linear: no backtracking stack on long strings.
_KEYED_NUMBER = (
    r'([{,]\s*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}])"
)
# The parser would rewrite only numbers with a fraction or an exponent, and minus zero.
_REWRITTEN = r":\s*+-?(?:0(?<=-0)|[0-9]++[.eE])"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DIGITS = r"^[0-9]+\z"


def parse_object(doc: Column) -> Column:
    """``map<string,string>`` of a JSON object's entries in document order, repeated keys kept.

    NULL when the document is null, malformed or not an object.  It is parsed as the only
    element of an array, which fails on any text after the object.
    """
    quoted = F.when(doc.rlike(_REWRITTEN), F.regexp_replace(doc, _KEYED_NUMBER, '$1"$2"')).otherwise(doc)
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    # The lambda names the parsed array, so that it is worked out once.
    return F.transform(F.array(parsed), lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]


def object_entries(doc: Column) -> Column:
    """``array<struct<key,value>>`` of a JSON object's entries in document order.

    NULL when the document is null, malformed or not an object.  Repeated keys are kept.
    """
    return F.map_entries(parse_object(doc))


def last_occurrence(entries: Column) -> Column:
    """Drop every entry whose exact key occurs again later in the array."""
    keys = F.transform(entries, lambda e: e["key"])
    deduped = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(deduped)


def is_digit_text(text: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; NULL text is False."""
    return F.coalesce(text.rlike(_DIGITS), F.lit(False))


def digits_at_least(text: Column, bound: int) -> Column:
    """For digit text: is its integer value >= bound (no overflow for any length)."""
    stripped = F.regexp_replace(text, r"^0+", "")
    width = len(str(bound))
    return (F.length(stripped) > width) | (
        (F.length(stripped) == width) & (stripped >= F.lit(str(bound)))
    )


def integer_text(text: Column, type_name: str = "bigint") -> Column:
    """Integer from text of an optional minus sign and digits; NULL for anything else or on overflow."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(type_name))
