"""A Bloom filter in plain Spark SQL, used to drop rows with no join match before a shuffle.

The filter is a table of blocks (pages), each an array of 64-bit words (cells), and a key sets a
few bits in one word. It is applied with a broadcast join, so filtering happens map-side. Its size
is capped: more keys raise the false positive rate, but there are never false negatives. With less
than one bit per key the filter is not worth its cost, and it passes every row.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of one filter's bit array, in bytes.
LIMIT_SETTING = "spark.clinilake.bloomFilterBytes"
DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024

# Gives a false positive rate of about 1%.
BITS_PER_KEY = 12

_WORDS_PER_BLOCK = 16
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_MAX_HASHES = 4


@dataclass(frozen=True)
class _BitLayout:
    """Maps a key's hash to its position in a filter with ``pages`` blocks and ``marks`` hashes.

    The high 32 bits select the block; the low 32 bits select the word and the bits within it.
    """

    pages: int
    marks: int

    def page(self, key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 32) % self.pages

    def cell(self, key_hash: Column) -> Column:
        return F.pmod(
            F.shiftright(key_hash, 6 * _MAX_HASHES), F.lit(_WORDS_PER_BLOCK)
        ).cast("int")

    def bits(self, key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(self.marks)
        )
        one = F.lit(1).cast("long")
        masks = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return reduce(Column.bitwiseOR, masks)


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, sized for ``expected`` keys.

    All columns form a composite key, and null is treated as a regular value. Construction is lazy
    and triggers no Spark job. Probe columns must match the key columns in type and order.
    """

    def __init__(self, keys: DataFrame, expected: int):
        max_bytes = int(
            keys.sparkSession.conf.get(LIMIT_SETTING, str(DEFAULT_LIMIT_BYTES))
        )
        expected = max(expected, 1)
        num_blocks = max(1, min(expected * BITS_PER_KEY, 8 * max_bytes) // _BLOCK_BITS)
        self._is_full = expected > num_blocks * _BLOCK_BITS
        optimal_num_hashes = round(math.log(2) * num_blocks * _BLOCK_BITS / expected)
        self._layout = layout = _BitLayout(
            num_blocks, min(max(optimal_num_hashes, 1), _MAX_HASHES)
        )

        key_hash = F.xxhash64(*keys.columns)
        masks_df = keys.select(
            layout.page(key_hash), layout.cell(key_hash), layout.bits(key_hash)
        )
        word_exprs = (
            f"bit_or(if(cell = {i}, bits, 0L))" for i in range(_WORDS_PER_BLOCK)
        )
        self._pages = (
            masks_df.toDF("_page", "cell", "bits")
            .groupBy("_page")
            .agg(F.expr(f"array({', '.join(word_exprs)})").alias("_cells"))
        )

    def passing(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df if self._is_full else self._join(df, key_cols, "left_semi")

    def failing(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the complement of ``passing``: rows whose key is definitely not in the filter."""
        return df.limit(0) if self._is_full else self._join(df, key_cols, "left_anti")

    def _join(self, df: DataFrame, key_cols: tuple[str, ...], how: str) -> DataFrame:
        key_hash = F.xxhash64(*key_cols)
        layout = self._layout
        unset_bits = F.bitwise_not(F.col("_cells")[layout.cell(key_hash)]).bitwiseAND(
            layout.bits(key_hash)
        )
        might_contain = (layout.page(key_hash) == F.col("_page")) & (unset_bits == 0)
        return df.join(F.broadcast(self._pages), might_contain, how)
