"""Masking of matched records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redacta.config import DEFAULT_CONFIG, ErasureConfig
from redacta.functions.masking import mask_integer, mask_string


def mask_rules(df: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Erased value of every masked column present in ``df``."""
    rules = {c: mask_string(c, config.sentinel) for c in config.string_columns if c in df.columns}
    if config.mask_integers:
        types = dict(df.dtypes)
        rules.update({c: mask_integer(c, types[c]) for c in config.integer_columns if c in df.columns})
    return rules


def mask_columns(df: DataFrame, config: ErasureConfig = DEFAULT_CONFIG,
                 when: Column | None = None) -> DataFrame:
    """Overwrite the identifying columns, in place, keeping all other columns.

    With ``when`` only rows where it holds are masked.
    """
    rules = mask_rules(df, config)
    if when is not None:
        rules = {c: F.when(when, e).otherwise(F.col(c)) for c, e in rules.items()}
    return df.withColumns(rules)
