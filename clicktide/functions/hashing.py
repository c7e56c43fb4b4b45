"""Hash function that maps a visitor ID to a bitmap index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of an hourly visitor bitmap (64 MB), and the base of the polynomial hash used for the bit index.
BITMAP_BITS = 1 << 29
HASH_SEED = 61

_MAX_BITS = 1 << 52
_MAX_DIGITS = len(str(2**63))


def visitor_bit_index(
    id_col: str = "user_id", bits: int = BITMAP_BITS, seed: int = HASH_SEED
) -> Column:
    """Map an ID to ``[0, bits)`` with a base-``seed`` polynomial hash of its decimal string's character codes.

    The polynomial is unrolled into integer arithmetic with one term per decimal place. Spark can generate code for
    this, whereas a fold over the characters would be interpreted.
    """
    if not 0 < bits <= _MAX_BITS:
        raise ValueError("bits must be from 1 to 2^52")
    weights = [pow(seed, place, bits) for place in range(_MAX_DIGITS + 1)]
    digits_sql = " + ".join(
        f"`{id_col}` DIV {10**place} % 10 * {weights[place]}"
        for place in range(_MAX_DIGITS)
    )

    # A digit's character code is its value plus ord("0"), so the remaining offset depends only on length and sign.
    positive_offsets = [
        ord("0") * sum(weights[: place + 1]) for place in range(len(weights))
    ]
    negative_offsets = [
        ord("0") * sum(weights[:place]) + ord("-") * weights[place]
        for place in range(len(weights))
    ]
    offsets_sql = f"if(`{id_col}` < 0, array{tuple(negative_offsets)}, array{tuple(positive_offsets)})"
    return F.expr(
        f"(abs({digits_sql}) + element_at({offsets_sql}, length(CAST(`{id_col}` AS STRING)))) % {bits}"
    )
