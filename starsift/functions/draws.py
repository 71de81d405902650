"""Deterministic pseudo-random sampling based on a hash of the row key.

``rand`` and ``randomSplit`` depend on row order and file layout, so a recomputed partition can
leak a review into both sides of a split. Hashing the key avoids this, and is also stable when
other rows are added or removed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
_FRACTION_BITS = 53


def uniform_draw(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts or seeds give independent draws."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)
