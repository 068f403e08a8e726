"""Bloom filter pre-filtering: isolate the few rows a join or aggregation can affect, so the rest skip the shuffle.

The Bloom filter is stored as a table of 64-bit words. It has at most about a million rows regardless of the
number of keys, so it can always be broadcast. It has no false negatives, but its false positive rate grows
as it fills. Callers compare the candidate rows exactly, so hash collisions never affect the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.scratch import broadcast_limit, is_broadcastable, materialize

# A key's fingerprint encodes a word index and three 6-bit positions of the bits to set in that word.
_WORD_INDEX_BITS = 20
_POSITION_BITS = 3 * 6


def _fingerprint(key: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col(key).cast("string")), 64 - _WORD_INDEX_BITS - _POSITION_BITS
    )


def _word() -> Column:
    return F.shiftright("_print", _POSITION_BITS)


def _bloom_mask() -> Column:
    positions = [
        F.shiftright("_print", shift).bitwiseAND(63).cast("int")
        for shift in range(0, _POSITION_BITS, 6)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), map(_bit_at, positions))


def _bit_at(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _build_bloom_filter(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy(_word().alias("_word")).agg(
        F.bit_or(_bloom_mask()).alias("_bits")
    )


def _flag_bloom_matches(
    rows: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    hashed = rows.withColumn("_print", _fingerprint(key)).withColumn("_word", _word())
    mask = _bloom_mask()
    is_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return hashed.join(F.broadcast(bloom_filter), "_word", "left").select(
        *rows.columns, is_match.alias(flag_col)
    )


def _split(flagged: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    return flagged.filter(F.col(flag_col)).drop(flag_col), flagged.filter(
        ~F.col(flag_col)
    ).drop(flag_col)


def flag_possible_duplicates(rows: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, which is false only if the row's key is unique. Nulls count as one key.

    Scans the keys eagerly and shuffles only their fingerprints. If broadcasting is disabled, all rows are flagged.
    """
    if broadcast_limit(rows.sparkSession) < 0:
        return rows.withColumn(flag_col, F.lit(True))
    duplicate_fingerprints = (
        rows.groupBy(_fingerprint(key).alias("_print"))
        .count()
        .filter(F.col("count") > 1)
    )
    return _flag_bloom_matches(
        rows,
        key,
        materialize(_build_bloom_filter(duplicate_fingerprints), "sieve"),
        flag_col,
    )


def split_possible_duplicates(
    rows: DataFrame, key: str, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is definitely unique. Each output scans ``rows``.

    Rows for which ``also`` is true go to the first output regardless of their key.
    """
    flagged = flag_possible_duplicates(rows, key, "_passes")
    if also is not None:
        flagged = flagged.withColumn(
            "_passes", F.col("_passes") | also.eqNullSafe(True)
        )
    return _split(flagged, "_passes")


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match the single column of ``keys_df`` and those that definitely do not.

    If ``keys_df`` is small enough to broadcast, no Bloom filter is needed and all rows go to the first output.
    """
    (key,) = keys_df.columns
    if broadcast_limit(rows.sparkSession) < 0 or is_broadcastable(keys_df):
        return rows, rows.limit(0)
    return _split(
        _flag_bloom_matches(
            rows,
            key,
            _build_bloom_filter(keys_df.select(_fingerprint(key).alias("_print"))),
            "_passes",
        ),
        "_passes",
    )
