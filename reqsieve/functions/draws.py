"""Deterministic pseudorandom sampling based on a hash of each row's key.

Unlike ``rand()``, the results do not depend on partitioning or row order and are stable across
task retries.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    get,
    lit,
    pmod,
    size,
    substring,
    transform,
    xxhash64,
)

SEED = 42
TOKEN_ALPHABET = string.ascii_lowercase + string.digits
HEX_ALPHABET = "0123456789ABCDEF"
FRACTION_BITS = 52
# For Poisson(1), the probability of a larger count is below the resolution of Draw.fraction().
MAX_POISSON_COUNT = 18


@dataclass(frozen=True)
class Draw:
    """A uniform 64-bit hash per row, used to sample values and derive further draws."""

    bits: Column

    @classmethod
    def of(cls, key: Column, namespace: str, seed: int = SEED) -> "Draw":
        """Create a draw from a key. Different namespaces or seeds give independent draws."""
        return cls(xxhash64(lit(f"{namespace}/{seed}"), key))

    def next(self, salt: Column | str) -> "Draw":
        """Derive a new draw for the same row, independent for each value of ``salt``."""
        return Draw(xxhash64(self.bits, lit(salt)))

    def below(self, bound: Column | int) -> Column:
        """Sample an integer from 0 to ``bound - 1``."""
        return pmod(self.bits, lit(bound))

    def between(self, low: Column | int, high: Column | int) -> Column:
        """Sample an integer from ``low`` to ``high`` inclusive."""
        return self.below(high - low + 1) + low

    def fraction(self) -> Column:
        """Sample a uniform value in the open interval (0, 1)."""
        return (self.below(1 << FRACTION_BITS) + 0.5) / float(1 << FRACTION_BITS)

    def poisson(self, at_least: int = 0) -> Column:
        """Sample a row's bootstrap count from Poisson(1), conditioned on being ``at_least`` or more."""
        cum_weights = list(
            accumulate(
                1 / math.factorial(n) for n in range(at_least, MAX_POISSON_COUNT + 1)
            )
        )
        cdf = lit([weight / cum_weights[-1] for weight in cum_weights])
        # Wrap the uniform sample in an array so its hash is computed once, not once per CDF entry.
        cdf_indices = transform(
            array(self.fraction()), lambda u: size(F.filter(cdf, lambda p: p < u))
        )
        return at_least + cdf_indices[0]

    def one_of(self, options: Column | Sequence[str]) -> Column:
        """Sample one element from an array column or a short list."""
        options = options if isinstance(options, Column) else lit(list(options))
        return get(options, self.below(size(options)).cast("int"))

    def characters(self, alphabet: str, length: Column | int) -> Column:
        """Generate a string of ``length`` characters sampled from ``alphabet``."""

        def sample_char(_: Column, position: Column) -> Column:
            return substring(
                lit(alphabet),
                self.next(position).between(1, len(alphabet)).cast("int"),
                1,
            )

        return array_join(transform(array_repeat(lit(0), length), sample_char), "")
