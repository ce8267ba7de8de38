"""Masking and status rules as native Column expressions.

Keeping them as literals and ``CASE`` expressions (rather than Python UDFs)
lets Catalyst fold constants and keeps masking inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from redacta.config import FAILURE, IN_PROGRESS, SENTINEL, SUCCESS


def mask_string(c: Column | str | None = None, sentinel: str = SENTINEL) -> Column:
    """Erased value of a string column: always the sentinel, NULL included."""
    return F.lit(sentinel)


def mask_integer(c: Column | str | None = None, data_type: str = "int") -> Column:
    """Erased value of an integer column: always 0, NULL included."""
    return F.lit(0).cast(data_type)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def erasure_status(c: Column | str, sentinel: str = SENTINEL,
                   success: str = SUCCESS, failure: str = FAILURE) -> Column:
    """Verification of one stored value: success when NULL or exactly the sentinel."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit(sentinel)), F.lit(success)).otherwise(F.lit(failure))


def normalize_status(c: Column | str, sentinel: str = SENTINEL,
                     failure: str = FAILURE) -> Column:
    """Report status cleanup: NULL or the sentinel become the failure label."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit(sentinel)), F.lit(failure))


def status_rank(c: Column | str) -> Column:
    """Tie-break rank of ledger statuses: failure over success over in progress."""
    c = _col(c)
    return (F.when(c == F.lit(FAILURE), F.lit(3))
             .when(c == F.lit(SUCCESS), F.lit(2))
             .when(c == F.lit(IN_PROGRESS), F.lit(1))
             .otherwise(F.lit(0)))
