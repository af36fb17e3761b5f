"""Vertex key expressions: integer key parsing, the hash key policy, shards.

Keys arrive as text.  In an integer id space a key is valid only when it is an
optional minus sign followed by ASCII digits (leading zeros allowed, no blanks)
and its value fits a signed 64-bit integer.  In a text id space keys are turned
into 64-bit ids by MurmurHash64A, and any id is placed on one of ``n`` storage
shards by reading it as an unsigned 64-bit integer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from graphloom.session import ship_module

# Executors may not have this package installed: send this module's code with
# the tasks that use it.
ship_module(__name__)

# Java regex: optional minus, ASCII digits, then the true end of input (\z, so a
# trailing newline is not accepted the way "$" would accept it).
INT_KEY_PATTERN = r"^-?[0-9]+\z"

# Reasons attached to rejected keys.
NULL_KEY = "null key"
NOT_NUMERIC = "not numeric"
OUT_OF_RANGE = "out of range"

# MurmurHash64A parameters of the store's hash key policy: multiplier, shift
# and seed (the seed 0xc70f6907 is taken as an unsigned 64-bit value).
MURMUR_MULTIPLIER = 0xC6A4A7935BD1E995
MURMUR_SHIFT = 47
MURMUR_SEED = 0xC70F6907


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_key(key) -> Column:
    """The signed 64-bit id of a text key, or null when the key is not valid."""
    key = _col(key)
    return F.when(key.rlike(INT_KEY_PATTERN), key.try_cast("long"))


def int_key_reason(key) -> Column:
    """Why a text key is not a valid integer id; null for a valid key."""
    key = _col(key)
    return (
        F.when(key.isNull(), F.lit(NULL_KEY))
        .when(~key.rlike(INT_KEY_PATTERN), F.lit(NOT_NUMERIC))
        .when(key.try_cast("long").isNull(), F.lit(OUT_OF_RANGE))
    )


def murmur64a(keys: list[bytes]) -> np.ndarray:
    """MurmurHash64A of each byte string, as signed 64-bit integers.

    Vectorised over keys of the same block count: each group is one
    little-endian ``uint64`` matrix, so the mixing runs as NumPy column
    operations with wrapping 64-bit arithmetic.
    """
    m = np.uint64(MURMUR_MULTIPLIER)
    r = np.uint64(MURMUR_SHIFT)
    seed = np.uint64(MURMUR_SEED)
    n = len(keys)
    out = np.zeros(n, dtype=np.uint64)
    if n == 0:
        return out.view(np.int64)
    lengths = np.fromiter((len(k) for k in keys), dtype=np.int64, count=n)
    blocks = lengths // 8
    with np.errstate(over="ignore"):
        for nb in np.unique(blocks):
            idx = np.flatnonzero(blocks == nb)
            width = int(nb + 1) * 8
            buf = b"".join(keys[i].ljust(width, b"\0") for i in idx)
            mat = np.frombuffer(buf, dtype="<u8").reshape(len(idx), int(nb) + 1)
            length = lengths[idx].astype(np.uint64)
            h = seed ^ (length * m)
            for b in range(int(nb)):
                k = mat[:, b] * m
                k ^= k >> r
                k *= m
                h ^= k
                h *= m
            tail = mat[:, int(nb)]
            h = np.where((length & np.uint64(7)) != 0, (h ^ tail) * m, h)
            h ^= h >> r
            h *= m
            h ^= h >> r
            out[idx] = h
    return out.view(np.int64)


@F.pandas_udf(LongType())
def _murmur_udf(keys: pd.Series) -> pd.Series:
    present = keys.notna().to_numpy()
    values = np.zeros(len(keys), dtype=np.int64)
    if present.any():
        encoded = [s.encode("utf-8") for s in keys[present]]
        values[present] = murmur64a(encoded)
    return pd.Series(values, dtype="Int64").where(present, None)


def hash_key(key) -> Column:
    """The hash key policy: MurmurHash64A of the key's UTF-8 bytes, as is."""
    return _murmur_udf(_col(key))


def shard_of(vid, num_shards: int) -> Column:
    """Storage shard ``(vid as unsigned 64-bit) mod n + 1`` of an integer id.

    The unsigned remainder is computed from the id's upper 63 bits and its
    lowest bit, which keeps the arithmetic in signed longs.
    """
    vid = _col(vid)
    n = F.lit(int(num_shards)).cast("long")
    high = F.shiftrightunsigned(vid, 1) % n
    low = vid.bitwiseAND(F.lit(1).cast("long"))
    return (((high * 2 + low) % n) + 1).cast("int")


def text_shard_of(key, num_shards: int) -> Column:
    """Storage shard of a text key in a hashed (string) id space."""
    return shard_of(hash_key(key), num_shards)
