"""Statistics over array columns, evaluated by Spark's higher-order functions, and
running ones for a single pass over ordered rows."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappush, heappushpop

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_median(values: Column) -> Column:
    """Exact median of a numeric array: the mean of the two middle values for an even count."""
    s = F.array_sort(values)
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def _weights(values: Column) -> Column:
    # Weight of the i-th value (i = 1 the oldest) is i squared.
    return F.transform(values, lambda x, i: (i + 1).cast("double") * (i + 1).cast("double"))


def weighted_mean(values: Column) -> Column:
    """sum(i^2 * x_i) / sum(i^2) over the array; 0 for an empty array."""
    weighted = F.transform(values, lambda x, i: (i + 1).cast("double") * (i + 1).cast("double") * x)
    num = F.aggregate(weighted, F.lit(0.0), lambda acc, v: acc + v)
    den = F.aggregate(_weights(values), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def weighted_std(values: Column) -> Column:
    """Population deviation with weights i^2, centred on the weighted mean first.

    Centring before squaring keeps equal values at exactly 0 rather than a
    tiny or negative variance.
    """
    # The one-element array gives the mean a name, so that it is computed once and not for each element.
    squares = F.flatten(
        F.transform(
            F.array(weighted_mean(values)),
            lambda m: F.transform(
                values, lambda x, i: (i + 1).cast("double") * (i + 1).cast("double") * (x - m) * (x - m)
            ),
        )
    )
    num = F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v)
    den = F.aggregate(_weights(values), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(den > 0, F.sqrt(num / den)).otherwise(F.lit(0.0))


class RunningMedian:
    """Exact median of the values so far; each new value costs the logarithm of their number.

    It can take up after ``count`` earlier values, given the ``middle`` of them in
    ascending order and how many lie ``below`` that: n more values move the median
    by at most n / 2 places.
    """

    def __init__(self, middle: Sequence[float] = (), below: int = 0, count: int = 0):
        half = (count + 1) // 2 - below
        self.lower = [-value for value in reversed(middle[:half])]  # negated, so that the largest comes first
        self.upper = list(middle[half:])
        self.count = count

    def add(self, value: float | None) -> float | None:
        """Takes in one value, unless it is null, and returns the median; null before any value."""
        if value is not None:
            if self.count % 2 == 0:
                heappush(self.lower, -heappushpop(self.upper, value))
            else:
                heappush(self.upper, -heappushpop(self.lower, -value))
            self.count += 1
        if not self.count:
            return None
        return (-self.lower[0] + (self.upper[0] if self.count % 2 == 0 else -self.lower[0])) / 2


class RunningWeighted:
    """Mean and population deviation of the values so far, the i-th weighted by i squared; both 0 before any value.

    The mean moves towards each value and squares are taken around it, so
    equal values have a deviation of exactly 0. It can take up after ``n``
    earlier values, given their summed weights, mean and weighted squares.
    """

    def __init__(self, n: int = 0, weight: float = 0.0, mean: float = 0.0, squares: float = 0.0):
        self.n, self.weight, self.mean, self.squares = n, weight, mean, squares

    def add(self, value: float | None) -> tuple[float, float]:
        if value is not None:
            self.n += 1
            added = float(self.n * self.n)
            self.weight += added
            off = value - self.mean
            self.mean += off * (added / self.weight)
            self.squares += added * off * (value - self.mean)
        return self.mean, (self.squares / self.weight) ** 0.5 if self.n else 0.0
