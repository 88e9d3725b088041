"""A split-block Bloom filter backed by a DataFrame, so both building and probing are distributed.

Each key hashes to one ``block`` of four 64-bit words and sets two bits in each word. At ten keys per block,
the filter uses 3.6 bytes per key and has a false positive rate of about 1 in 10,000.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEYS_PER_BLOCK = 10
_BLOCKS_PER_FILE = 2_000_000
_WORDS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class BloomFilter:
    """A compact probabilistic set of strings with no false negatives."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized by its exact distinct count."""
        n_blocks = df.select(F.xxhash64(key)).distinct().count() // _KEYS_PER_BLOCK + 1
        words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        return cls(
            df.groupBy(_block_index(key, n_blocks).alias("block")).agg(*words), n_blocks
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load a filter written by ``save``."""
        blocks = spark.read.parquet(path)
        first_row = blocks.select("n_blocks").first()
        return cls(blocks.drop("n_blocks"), first_row.n_blocks if first_row else 1)

    def save(self, path: str) -> None:
        """Write the filter as Parquet, in as few files as its size allows."""
        partitioned = self.blocks.repartition(
            self.n_blocks // _BLOCKS_PER_FILE + 1, "block"
        )
        partitioned.withColumn("n_blocks", F.lit(self.n_blocks)).write.parquet(path)

    def drop_members(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        is_member = reduce(
            and_,
            (
                F.col(word).bitwiseAND(mask) == mask
                for word, mask in _bit_masks(key).items()
            ),
        )
        probed = df.withColumn("block", _block_index(key, self.n_blocks)).join(
            self.blocks, "block", "left"
        )
        return probed.filter(~is_member.eqNullSafe(True)).select(*df.columns)


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast(
        "int" if n_blocks < 2**31 else "bigint"
    )


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's two-bit mask for each word. Each bit position comes from six bits of a second hash."""
    secondary_hash = F.xxhash64(F.lit(1), key)

    def bit_mask(index: int) -> Column:
        position = (
            F.shiftrightunsigned(secondary_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(_WORDS)
    }
