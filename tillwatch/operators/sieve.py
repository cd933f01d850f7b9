"""Prefilter a large table with a Bloom filter, so rows that cannot match skip the join.

Once a set of keys is too large to broadcast, Spark shuffles and sorts every row that is joined to
it. A Bloom filter needs only about ten bits per key, so it can still be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import columns

# Skip the Bloom filter for up to this many keys, since Spark can broadcast them directly.
FEW_KEYS = 10_000

# Caps the broadcast at 64 MB. Beyond 25 million keys, the false positive rate increases.
MAX_BLOCKS = 2**20

# Each key sets one bit per word of its block, giving a false positive rate of about 1 in 80.
_BLOCK_WORDS = 4
_KEYS_PER_BLOCK = 24


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches on all columns of ``keys``.

    ``df`` is not shuffled. ``keys`` may contain duplicates or nulls, and should be cheap to reread.
    """
    key_types_match = set(keys.dtypes) <= set(df.dtypes)
    if not key_types_match or (n_keys := keys.count()) <= FEW_KEYS:
        return df, df.limit(0)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    n_blocks = min(1 + n_keys // _KEYS_PER_BLOCK, MAX_BLOCKS)
    block_index = f"shiftrightunsigned({key_hash}, {6 * _BLOCK_WORDS}) % {n_blocks}"
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    word_aggs = columns(**{word: f"bit_or({mask})" for word, mask in bit_masks.items()})
    bloom_filter = F.broadcast(
        keys.groupBy(*columns(_block=block_index)).agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    might_contain = F.expr(f"_block = {block_index} AND {all_bits_set}")
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
