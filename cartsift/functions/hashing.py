"""Row hashes for comparing rows without shuffling their full contents.

Equal rows always have equal hashes: null equals null, NaN equals NaN and 0.0 equals -0.0.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from cartsift.functions.expressions import column

DIGEST = "_digest"

# The defaults depend on the session and would truncate timestamps to milliseconds.
_CANONICAL_JSON = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(values: Sequence[Column], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the values. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    return F.xxhash64(F.lit(seed), *values, *(F.isnull(value) for value in values))


def row_fingerprint(column_names: Sequence[str]) -> list[Column]:
    """Compute a fast 128-bit hash as two long columns, for counting distinct rows.

    The probability of any collision among a trillion distinct rows is below 1e-14.
    """
    values = [column(name) for name in column_names]
    return [row_hash(values, seed).alias(f"_fingerprint_{seed}") for seed in (1, 2)]


def row_digest(schema: StructType) -> Column:
    """Compute a row's SHA-256 digest for deduplication. It is collision-resistant even for adversarial input.

    The digest is safe to persist because it is independent of column order and session settings.
    """

    def canonicalize(field: StructField) -> Column:
        value = column(field.name)
        # Adding zero normalizes -0.0 to 0.0.
        return (
            (value + 0.0).alias(field.name)
            if isinstance(field.dataType, (FloatType, DoubleType))
            else value
        )

    values = [canonicalize(schema[name]) for name in sorted(schema.names)]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), _CANONICAL_JSON), 256)).alias(
        DIGEST
    )
