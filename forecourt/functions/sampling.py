"""Hash-based sampling. Values depend on a row's key rather than its partition, so task retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(key: Column | str, seed: int = 0) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
