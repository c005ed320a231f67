"""Pseudorandom numbers hashed from row values, deterministic across retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_BITS = 52


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value strictly between 0 and 1."""
    top_bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _BITS)
    return (top_bits + 0.5) / float(2**_BITS)
