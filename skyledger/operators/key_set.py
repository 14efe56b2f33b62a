"""Filter wide rows against a key set of any size while avoiding a shuffle of the non-matching rows."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger import session

# The Bloom filter is stored as a table of 64-bit words. At this load factor its false positive rate is under 2%.
KEYS_PER_WORD = 5
# Caps the Bloom filter's broadcast size. More keys mean more false positives, which add shuffle but do not affect results.
MAX_WORDS = 1_000_000
_BITS_PER_KEY = 4


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on the given key columns using null-safe equality."""
    conditions = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"groups.{key}")) for key in keys
    ]
    return left_df.alias("rows").join(right_df.alias("groups"), conditions, how)


def get_count_and_range_filter(keys_df: DataFrame) -> tuple[int, Column]:
    """Return the key count and a predicate that all keys satisfy: each integral column is within its min/max or null."""
    integral_columns = [
        field.name
        for field in keys_df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    key_count, *ranges = keys_df.agg(
        F.count("*"), *(F.array(F.min(key), F.max(key)) for key in integral_columns)
    ).first()
    in_range = F.lit(True)
    for key, (low, high) in zip(integral_columns, ranges):
        if low is not None:
            in_range &= F.col(key).between(low, high) | F.isnull(key)
    return key_count, in_range


class KeySet:
    """A null-safe key set backed by a narrow DataFrame that is cheap to re-read, such as a checkpoint.

    Small sets are broadcast. Large sets broadcast only a Bloom filter, and rows that pass it are then joined to the keys.

    Lookups push down a range filter on each integral key column, such as an epoch, so the scan can skip row groups.
    Set ``scattered`` for keys such as hashes, where a range filter would prune nothing.
    """

    def __init__(self, keys_df: DataFrame, *, scattered: bool = False):
        self.keys = keys_df
        self.size, self._in_range = (
            (keys_df.count(), F.lit(True))
            if scattered
            else get_count_and_range_filter(keys_df)
        )
        self._is_small = self.size <= session.BROADCAST_ROWS

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Rows with the same key stay together."""
        if not self.size:
            return df.limit(0), df
        if self._is_small:
            return self._join(df.filter(self._in_range), "left_semi"), self._join(
                df, "left_anti"
            )
        if df.select(*self.keys.columns).dtypes != self.keys.dtypes:
            # Skip the Bloom filter: equal values of different types hash differently.
            return df, df.limit(0)
        word_index, bitmask = self._place()
        joined_df = df.join(self._sieve, word_index == F.col("_word"), "left")
        might_match = self._in_range & F.col("_bits").bitwiseAND(bitmask).eqNullSafe(
            bitmask
        )
        return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
            ~might_match
        ).drop("_word", "_bits")

    def inside(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (a semi join)."""
        candidates_df, _ = self.split(df)
        return (
            candidates_df if self._is_small else self._join(candidates_df, "left_semi")
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (an anti join).

        Bloom filter false positives are first identified from the key columns, to avoid shuffling rows that will be dropped.
        """
        candidates_df, unmatched_df = self.split(df)
        if self._is_small:
            return unmatched_df
        false_positives_df = self._join(
            candidates_df.select(*self.keys.columns), "left_anti"
        ).distinct()
        return unmatched_df.unionByName(
            KeySet(session.checkpoint_eagerly(false_positives_df)).inside(candidates_df)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return null_safe_join(
            df,
            self.keys.hint("broadcast") if self._is_small else self.keys,
            self.keys.columns,
            how,
        )

    def _place(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index (from the high half of its hash) and bitmask (from the low half)."""
        key_hash = F.xxhash64(*self.keys.columns)
        positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        )
        num_words = min(self.size // KEYS_PER_WORD + 1, MAX_WORDS)
        return F.shiftrightunsigned(key_hash, 32) % num_words, reduce(
            lambda left, right: left.bitwiseOR(right), bits
        )

    @cached_property
    def _sieve(self) -> DataFrame:
        word_index, bitmask = self._place()
        bloom_filter_df = self.keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return session.checkpoint_eagerly(bloom_filter_df).hint("broadcast")
