"""Parsing of erasure request bodies under a fixed schema.

A body is a request when it is a JSON object.  ``ssn`` and ``Hash`` are read
from their exact, case-sensitive keys: a JSON string is kept as is, a number
keeps its digits, and null or a missing key give NULL.  Anything else (a
truncated object, ``key=value`` text, a JSON array or scalar, an empty body)
is malformed and is quarantined instead of processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
REQUEST_SCHEMA = f"ssn string, Hash string, {CORRUPT} string"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An object body starts with "{" and ends with "}", apart from JSON whitespace.
_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def parse_body(body: Column | str = "body") -> Column:
    """Struct ``(ssn, Hash, _corrupt_record)`` parsed from a body column."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, REQUEST_SCHEMA, _OPTIONS)


def is_json_object(parsed: Column, body: Column | str = "body") -> Column:
    """True when the body parsed cleanly as a JSON object, never NULL."""
    body = F.col(body) if isinstance(body, str) else body
    # The parser stops at the end of the first object.  As the only item of a list, and as one of
    # two, the body shows whether other text follows; a "]" in that text can fool one test, not both.
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2)
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull() & body.rlike(_OBJECT_SHAPE) & alone
    return F.coalesce(ok, F.lit(False))
