"""Records that probably belong to one person, judged by what they say about the person.

Two records that agree on a rare name, a birthday and a place are likely to be one person's; how likely
follows from how often strangers agree by chance, which value counts tell, and how often one
person's records agree, which expectation-maximisation fits.  Only agreement on two columns or more counts.

No pairs of records are built.  All records with the same two values form a block, and all of its
pairs have the same odds, so a block is judged once; counts of blocks also give the numbers of pairs to fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redacta.operators.linkage import connected_components

STEPS = 500
#: Share of one person's records that agree on a column, before any are seen; it weighs as much as one pair.
USUAL = 0.9


def _pairs(count: Column) -> Column:
    return count.cast("double") * (count - 1) / 2


def fit_agreement(pairs: dict[tuple, float], total: float, chance: Sequence[float]) -> tuple[float, np.ndarray]:
    """Share of all ``total`` pairs that are one person's, and how often such pairs agree on each column.

    ``pairs`` counts pairs by what they do on each column: agree (1), differ (0) or miss a value (None).
    ``chance`` is how often any two records agree.  If chance explains the counts, the share tends to 0.
    """
    seen = np.array([[np.nan if a is None else a for a in pattern] for pattern in pairs], float)
    counts = np.array(list(pairs.values()), float)
    known = ~np.isnan(seen)

    def likelihood(agree: np.ndarray) -> np.ndarray:
        return np.where(known, np.where(seen == 1, agree, 1 - agree), 1).prod(axis=1)

    strangers = likelihood(np.asarray(chance, float))
    share, agree = min(0.5, counts.sum() / max(total, 1)), np.full(len(chance), USUAL)
    for _ in range(STEPS):
        same = share * likelihood(agree)
        weight = counts * same / np.maximum(same + (1 - share) * strangers, 1e-300)
        share = weight.sum() / max(total, 1)
        agree = (USUAL + weight @ (seen == 1)) / (1 + weight @ known)
    return float(share), agree


def probable_persons(records: DataFrame, columns: Sequence[str], key: str = "token_id", least: float = 0.95) -> DataFrame:
    """``key, person, probability`` of records that are one person's with a probability of ``least`` or more.

    ``person`` is the least key of the person's records, ``probability`` that of the record's surest link.
    ``columns`` names three that say different things about a person.  ``records`` (stored, unique keys) is read several times.  Null values neither agree nor differ.
    """
    columns, n = list(columns), len(columns)
    if n != 3:
        raise ValueError("give three columns to compare")
    found = records.agg(*[F.count(c).alias(c) for c in columns], F.count("*").alias("_all")).first()
    chance, values = [], {}
    for c in columns:
        values[c] = records.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias(f"_n_{c}"))
        chance.append((values[c].agg(F.sum(_pairs(F.col(f"_n_{c}")))).first()[0] or 0) / max(found[c] * (found[c] - 1) / 2, 1))

    # Agreement on exactly the columns of a block: the others differ or miss a value.
    blocks, exact = {}, {}
    for size in range(n, 1, -1):
        for own in combinations(columns, size):
            others = [c for c in columns if c not in own]
            rows = records.where(" AND ".join(f"`{c}` IS NOT NULL" for c in own))
            blocks[own] = rows.groupBy(*own).agg(F.count("*").alias("_size"), *[F.count(c).alias(f"_known_{c}") for c in others]).where("_size > 1")
            if not others:
                exact[(1,) * n] = blocks[own].agg(F.sum(_pairs(F.col("_size")))).first()[0] or 0
                continue
            every, both = (x or 0 for x in blocks[own].agg(F.sum(_pairs(F.col("_size"))), F.sum(_pairs(F.col(f"_known_{others[0]}")))).first())
            exact[tuple(int(c in own) for c in columns)] = both - exact[(1,) * n]
            exact[tuple(1 if c in own else None for c in columns)] = every - both
    share, agree = fit_agreement(exact, found["_all"] * (found["_all"] - 1) / 2, chance)

    links = []
    for own, block in blocks.items():
        odds = F.lit(share / (1 - share))
        for c in own:
            block = block.join(values[c], c)
            odds = odds * float(agree[columns.index(c)]) * (found[c] - 1) / (F.col(f"_n_{c}") - 1)  # how rare the value is among the other records
        for c in set(columns) - set(own):
            i = columns.index(c)
            # A record without the value is linked with all others of the block, and so links them.
            odds = odds * F.when(F.col(f"_known_{c}") < F.col("_size"), 1.0).otherwise(float((1 - agree[i]) / max(1 - chance[i], 1e-9)))
        sure = block.withColumn("probability", odds / (1 + odds)).where(F.col("probability") >= least)
        links.append(records.join(sure.select(*own, "probability"), list(own)).select(
            key, F.substring(F.unhex(F.sha2(F.to_json(F.struct(*own)), 256)), 1, 16).alias("link"), "probability"))
    edges = links[0]
    for more in links[1:]:
        edges = edges.unionByName(more)
    edges = edges.checkpoint()
    surest = edges.groupBy(key).agg(F.max("probability").alias("probability"))
    return connected_components(surest.select(key), edges).withColumnRenamed("component", "person").join(surest, key)
