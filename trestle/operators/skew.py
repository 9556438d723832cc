"""Splitting join keys, so that no key's rows all go to one task.

An equi-join sends every row of one key to one task. When a key holds, say, a
third of a table, that task does a third of the work. Where one side is small,
each key can be split instead: the rows of the large side are spread over
``salts`` sub-keys by a hash of their id, and each row of the small side is
copied to every sub-key. Joining on (key, sub-key) gives exactly the pairs of the
plain join, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def spread_keys(small: DataFrame, large: DataFrame, large_id: str, salts: int) -> tuple[DataFrame, DataFrame]:
    """``small`` and ``large`` with a ``_salt`` column to join on together with the key.

    ``large_id`` is a column of ``large`` whose hash spreads the rows of a key.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    copies = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    spread = F.pmod(F.xxhash64(F.col(large_id)), F.lit(salts)).cast("int")
    return small.withColumn(SALT, copies), large.withColumn(SALT, spread)
