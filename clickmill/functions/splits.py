"""Assignment of rows to a training and a test side.

Sides come from a hash of the row's key, not from a random generator, so a task that is run again
after a failure, or on other partitions, puts every row on the same side as before.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 42

_HASH_BUCKETS = 1 << 30


def assign_split(is_train: Column) -> Column:
    """The side's name, from a condition for training."""
    return when(is_train, TRAIN).otherwise(TEST)


def in_split(side: str) -> Column:
    """Whether a row's ``side`` column names the given side."""
    return col("side") == side


def random_split(
    *key: str, seed: int = DEFAULT_SEED, train_share: float = 0.8
) -> Column:
    """A side drawn independently for every key; another seed gives another draw."""
    draw = pmod(xxhash64(lit(seed), *key), lit(_HASH_BUCKETS))
    return assign_split(draw < train_share * _HASH_BUCKETS)


def md5_split(*key: str) -> Column:
    """An 80/20 side from the MD5 digest of the key's parts, which any other tool can repeat."""
    leading_digits = substring(md5(concat_ws("::", *key)), 1, 8)
    return assign_split(conv(leading_digits, 16, 10).cast("bigint") % 10 < 8)
