"""Exact set membership as a column expression, backed by a Bloom filter cascade.

The first filter stores the listed keys. The second stores the first filter's false positives (unlisted keys), the third
stores the second filter's false positives (listed keys), and so on until a filter has none. This requires the complete
universe of keys that will be queried, and gives exact results for them in a few bits per listed key. See Larisch et al.,
"CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (IEEE S&P 2017).
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    count_if,
    decode,
    explode,
    expr,
    forall,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from haulshare.llm.rows import settle

# A single hash function would give the smallest cascade, but each level costs a pass over the remaining keys.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. The level ``number`` seeds the hashes, so false positives are independent across levels."""

    number: int
    hashes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_count: int, hash_count: int, level: int
    ) -> "BloomFilter":
        """Build a filter over the ``key`` column with a false positive rate of about one in ``2 ** hash_count``."""
        word_count = math.ceil(key_count * hash_count / math.log(2) / 64)
        positions_df = keys_df.select(
            explode(
                array(*_bit_positions(col("key"), level, hash_count, 64 * word_count))
            ).alias("at")
        )
        words_df = positions_df.groupBy(expr("at div 64")).agg(
            bit_or(expr("shiftleft(1L, int(at % 64))"))
        )
        bits = bytearray(8 * word_count)
        for index, word in words_df.collect():
            bits[8 * index : 8 * index + 8] = word.to_bytes(8, "little", signed=True)
        return cls(level, hash_count, bytes(bits))

    def might_contain(self, key: Column) -> Column:
        """Return a predicate that is true for every key in the filter. False positives are possible."""

        def is_bit_set(position: Column) -> Column:
            byte = substring(lit(self.bits), shiftright(position, 3).cast("int") + 1, 1)
            return (
                bit_get(F.ascii(decode(byte, "ISO-8859-1")), (position % 8).cast("int"))
                == 1
            )

        return forall(
            array(*_bit_positions(key, self.number, self.hashes, 8 * len(self.bits))),
            is_bit_set,
        )


def _bit_positions(
    key: Column, level: int, hash_count: int, bit_count: int
) -> list[Column]:
    return [
        pmod(xxhash64(lit(level), lit(seed), key), lit(bit_count))
        for seed in range(hash_count)
    ]


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between listed keys and unlisted false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade from a materialized DataFrame of distinct ``key`` values with an ``is_listed`` flag.

        Each level is sized to produce fewer false positives than it has keys. The cascade therefore takes about
        ``1.44 * log2(unlisted / listed) + 12`` bits per listed key, and under 12 bytes for any universe.
        """
        levels = []
        while True:
            is_included = col("is_listed") == (len(levels) % 2 == 0)
            included_count, excluded_count = universe_df.agg(
                count_if(is_included), count_if(~is_included)
            ).first()
            if not included_count:
                return cls(tuple(levels))
            hash_count = max(
                (excluded_count // included_count).bit_length(), _MIN_HASHES
            )
            levels.append(
                BloomFilter.of(
                    universe_df.filter(is_included),
                    included_count,
                    hash_count,
                    len(levels),
                )
            )
            universe_df = settle(
                universe_df.filter(is_included | levels[-1].might_contain(col("key")))
            )

    def contains(self, key: Column) -> Column:
        """Test whether a key from the universe is listed: the first level to reject it must store unlisted keys."""
        predicates = [level.might_contain(key) for level in reversed(self.levels)]
        return reduce(lambda acc, predicate: predicate & ~acc, predicates, lit(False))
