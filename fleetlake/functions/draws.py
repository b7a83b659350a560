"""Keyed, reproducible random draws.

``rand(seed)`` depends on how rows are split into partitions. Here a draw is a hash of the seed,
a tag naming the decision and the row's keys, so the same row gets the same number on any
partitioning, in batch or streaming. One tag per decision keeps decisions independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

_TWO_POW_53 = float(1 << 53)


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def uniform(seed, tag: str, *keys) -> Column:
    """A uniform double in [0, 1) from the seed, the tag and the key columns."""
    h = F.xxhash64(_col(seed).cast("long"), F.lit(tag), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bernoulli(p, seed, tag: str, *keys) -> Column:
    """True with probability ``p``."""
    return uniform(seed, tag, *keys) < _col(p)


def pick(values: Column, seed, tag: str, *keys) -> Column:
    """A uniformly chosen element of an array column (null for an empty array)."""
    n = F.size(values)
    i = F.floor(uniform(seed, tag, *keys) * n).cast("int")
    return F.when(n > 0, F.get(values, i))


def poisson_cdf_terms(rate: float) -> int:
    """Number of CDF terms after which the Poisson tail is below double precision."""
    return int(rate + 12 * math.sqrt(max(rate, 1.0)) + 30)


def poisson_cdf(rate: Column, terms: int) -> Column:
    """Cumulative Poisson probabilities P(N <= k) for k = 0..terms-1, as an array column.

    Built per row from the rate, each term from the one before and in log space; meant to be evaluated
    once per setting row (a feed) and joined to the rows that draw from it.
    """
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("cdf"))

    def add(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(so_far["cdf"], total).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(terms - 1)), start, add, lambda end: end["cdf"])


def poisson_from_cdf(cdf: Column, u: Column) -> Column:
    """Inverse-CDF draw: the number of CDF entries not above ``u``."""
    return F.size(F.filter(cdf, lambda c: c <= u))
