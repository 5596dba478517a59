"""Deterministic hash expressions: fold membership and hashed feature indexes.

Both are pure column expressions, so they run inside whole-stage codegen and
give the same answer on every executor and on every re-run of a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLD_SEED = 2018


def _md5_prefix_uint(text: Column) -> Column:
    """First 8 hex digits of md5(text) read as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_fold(key: Column, k: int = 5, seed: int = FOLD_SEED) -> Column:
    """Fold in ``[0, k)``: md5('<seed>:<key>') first 8 hex digits mod k."""
    return F.pmod(_md5_prefix_uint(F.concat(F.lit(f"{seed}:"), key.cast("string"))), F.lit(k)).cast("int")


def hash_unit(key: Column, salt: str) -> Column:
    """A value in [0, 1) from md5(salt:key); used for seeded sampling decisions."""
    return _md5_prefix_uint(F.concat(F.lit(f"{salt}:"), key.cast("string"))) / F.lit(4294967296.0)


def md5_mod(text: Column, modulus: int) -> Column:
    """md5(text) read as a 128-bit integer, modulo ``modulus`` (exact).

    The digest is folded 32 bits at a time: r = (r * 2^32 + chunk) mod m,
    which stays inside 64-bit arithmetic for any modulus below 2^31.
    """
    digest = F.md5(text)
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(4294967296) + chunk, F.lit(modulus))
    return acc
