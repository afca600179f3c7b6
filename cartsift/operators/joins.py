"""Equi-join helpers for skewed keys and for joins where few rows have a match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import column

MAX_BROADCAST_ROWS = 1_000_000
SALT_BUCKETS = 1_024
# A prime, so that keys with a regular stride use all bits. The bitmap is a table of at most 2 ** 18 longs.
SIEVE_BITS = 16_777_213


def salt_column(spread_by: str) -> Column:
    """Hash ``spread_by``, a column that varies within a join key, into one of :data:`SALT_BUCKETS` buckets.

    Unlike a random salt, a hash is deterministic across task retries.
    """
    return F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting each join key across up to :data:`SALT_BUCKETS` tasks.

    Lookup rows are replicated only for the salts that occur with their key, which keeps rare keys cheap.
    ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", salt_column(spread_by))
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, on)
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    lookup_size: int,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``lookup`` of at most ``lookup_size`` rows, broadcasting if it is small and salting otherwise."""
    if lookup_size <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, spread_by, how)


def split_by_candidate_keys(
    rows: DataFrame, wanted: DataFrame, key: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into those whose integer key may be in ``wanted`` and those whose key is not.

    Only the candidate rows then need to be shuffled for a join. The filter is a fixed-size broadcast bitmap:
    false positives increase with the number of keys in ``wanted``, but there are no false negatives.
    """
    bit_index = F.pmod(key, F.lit(SIEVE_BITS)).cast("int")
    slot = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.withColumn("_slot", slot).join(F.broadcast(bitmap), "_slot", "left")
    is_candidate = F.coalesce(F.col("_bits").bitwiseAND(mask), F.lit(0)) != 0
    columns = list(map(column, rows.columns))
    return joined.filter(is_candidate).select(columns), joined.filter(
        ~is_candidate
    ).select(columns)
