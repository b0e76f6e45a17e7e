"""Random columns that are pure functions of a seed, a stream name and the row's key.

`rand()` depends on how rows are partitioned and ordered, so a retried task can draw other values.
A hash of the key cannot: the same row gets the same draw on any cluster and in any attempt.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_BITS = 52
# At this mean, a count beyond so many steps is rarer than the uniform's bits can express.
_INVERSION_MAX_MEAN = 8.0
_INVERSION_STEPS = 42
# A Poisson attempt succeeds more than 23% of the time, so 13 rounds of 13 all but never fail.
_MAX_ATTEMPTS = 13
# From here on, Stirling's series gives the logarithm of a factorial to double precision.
_STIRLING_THRESHOLD = 64


class KeyedRandom:
    """Independent random columns for the rows that `key` identifies.

    Each stream name gives its own column, and the same name gives the same column again. Key
    columns must not be null, and their types matter: an int and a bigint of equal value differ.
    """

    def __init__(self, seed: int, *key: Column | str) -> None:
        self._seed = seed
        self._key = key

    def uniform(
        self, stream: str, low: float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Uniform between `low` and `high`; on the unit interval neither end is ever drawn."""
        digest = hashlib.sha256(f"{self._seed}/{stream}".encode()).digest()
        stream_id = int.from_bytes(digest[:8], "big", signed=True)
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(stream_id), *self._key), 64 - _UNIFORM_BITS
        )
        return (bits + 0.5) * 2.0**-_UNIFORM_BITS * (high - low) + low

    def normal(
        self, stream: str, mean: Column | float = 0.0, std: Column | float = 1.0
    ) -> Column:
        """Normal, by the Box-Muller transform of two uniforms."""
        length = F.sqrt(-2.0 * F.log(self.uniform(f"{stream}/length")))
        angle = self.uniform(f"{stream}/angle", high=math.tau)
        return length * F.cos(angle) * std + mean

    def poisson(self, stream: str, mean: Column) -> Column:
        """Poisson count as a bigint: 0 for a mean of 0, null for a null or negative mean.

        Poisson counts add up, so it is the sum of two exact draws: one by inversion for the first
        few units of the mean, which is cheap, and one by rejection for any rest, whose cost does
        not grow with the mean.
        """
        head = F.least(mean, F.lit(_INVERSION_MAX_MEAN))
        rest = mean - _INVERSION_MAX_MEAN

        def attempt(*number: Column) -> Column:
            draws = KeyedRandom(self._seed, *self._key, *number)
            side = draws.uniform(f"{stream}/side", low=-1.0)
            return _try_sample_poisson(draws.uniform(f"{stream}/height"), side, rest)

        first = _poisson_quantile(self.uniform(f"{stream}/head"), head)
        more = _first_success(
            lambda major: _first_success(lambda minor: attempt(major, minor))
        )
        return F.when(mean > 0, first + F.when(rest > 0, more).otherwise(0)).when(
            mean == 0, 0
        )

    def index(self, stream: str, size: Column | int) -> Column:
        """Uniform bigint in 0..size-1."""
        return F.floor(self.uniform(stream) * size)

    def element(self, stream: str, array: Column) -> Column:
        """Uniform pick from an array; null if it is empty or null."""
        return F.get(array, self.index(stream, F.size(array)).cast("int"))


def poisson_probability(count: int, mean: Column) -> Column:
    """Probability of exactly `count` events for a non-negative `mean`."""
    log_probability = count * F.log(mean) - mean - math.lgamma(count + 1)
    return F.when(mean > 0, F.exp(log_probability)).otherwise(float(count == 0))


def _poisson_quantile(uniform: Column, mean: Column) -> Column:
    """The count at which the Poisson probabilities add up to `uniform`, for a small mean.

    One number is carried along: what is left of `uniform` in units of the current count's
    probability or, once that has run out, minus the number of steps taken.
    """

    def spend(left: Column, step: Column) -> Column:
        goes_on = (left - 1.0) * (step / mean)
        return F.when(left < 0.0, left).when(left > 1.0, goes_on).otherwise(-step)

    def count(left: Column) -> Column:
        return (
            F.when(left < 0.0, -1.0 - left).otherwise(_INVERSION_STEPS).cast("bigint")
        )

    steps = F.sequence(F.lit(1), F.lit(_INVERSION_STEPS)).cast("array<double>")
    return F.aggregate(steps, uniform * F.exp(mean), spend, count)


def _try_sample_poisson(height: Column, side: Column, mean: Column) -> Column:
    """A count by the ratio of two uniforms, or null if it is rejected.

    The bounding shape is that of Ahrens and Dieter, "A convenient sampling method with bounded
    computation times for Poisson distributions" (1991).
    """
    width = F.sqrt((mean + 0.5) * (2 / math.e)) + (1.5 - math.sqrt(3 / math.e))

    def judge(count: Column) -> Column:
        odds = _log_probability(count, mean) - _log_probability(F.floor(mean), mean)
        return F.when((count >= 0) & (2 * F.log(height) <= odds), count)

    # As the argument of a function, the proposed count is worked out only once.
    return F.transform(F.array(F.floor(mean + 0.5 + width * side / height)), judge)[0]


def _log_probability(count: Column, mean: Column) -> Column:
    """The logarithm of a Poisson probability, arranged so that no large terms cancel."""
    k = count.cast("double")
    known = [
        math.lgamma(n + 1) - n * math.log(n) + n for n in range(1, _STIRLING_THRESHOLD)
    ]
    series = (
        F.log(math.tau * k) / 2
        + (1 / 12 - (1 / 360 - 1 / (1260 * k * k)) / (k * k)) / k
    )
    listed = F.get(
        F.expr(f"array({'D, '.join(map(repr, known))}D)"), (count - 1).cast("int")
    )
    rest = F.when(count < _STIRLING_THRESHOLD, listed).otherwise(series)
    return F.when(count == 0, -mean).otherwise(
        k - mean - k * F.log1p((k - mean) / mean) - rest
    )


def _first_success(attempt: Callable[[Column], Column]) -> Column:
    """The first of `_ROUNDS` numbered attempts that is not null; later ones are not made."""
    numbers = F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS))
    nothing = F.lit(None).cast("bigint")
    return F.aggregate(
        numbers, nothing, lambda found, number: F.coalesce(found, attempt(number))
    )
