"""FarmHash Fingerprint64 as an Arrow-batched pandas UDF.

Experiment arms are assigned from the public 64-bit FarmHash Fingerprint64
(farmhashna) of the id's UTF-8 bytes, read as a signed integer. Spark has no
built-in for it, so this module computes it with NumPy over whole Arrow
batches: strings of equal byte length are hashed together as one
``uint64`` matrix, so the Python cost is per batch and per distinct length,
never per row.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Python workers may not have this package installed: ship the UDF code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Multiplicative constants of FarmHash (k0, k1, k2).
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)

_U64 = np.uint64


def _rot(v, shift: int):
    s = _U64(shift)
    return (v >> s) | (v << _U64(64 - shift))


def _shift_mix(v):
    return v ^ (v >> _U64(47))


def _mix16(u, v, mul):
    a = (u ^ v) * mul
    a ^= a >> _U64(47)
    b = (v ^ a) * mul
    b ^= b >> _U64(47)
    return b * mul


def _load64(m, at: int):
    """Little-endian 64-bit words at byte offset ``at`` of every row of ``m``."""
    return np.ascontiguousarray(m[:, at:at + 8]).view("<u8")[:, 0].astype(_U64)


def _load32(m, at: int):
    return np.ascontiguousarray(m[:, at:at + 4]).view("<u4")[:, 0].astype(_U64)


def _len_0_to_16(m, n: int):
    rows = m.shape[0]
    if n >= 8:
        mul = K2 + _U64(n * 2)
        a = _load64(m, 0) + K2
        b = _load64(m, n - 8)
        c = _rot(b, 37) * mul + a
        d = (_rot(a, 25) + b) * mul
        return _mix16(c, d, mul)
    if n >= 4:
        mul = K2 + _U64(n * 2)
        a = _load32(m, 0)
        return _mix16(_U64(n) + (a << _U64(3)), _load32(m, n - 4), mul)
    if n > 0:
        a = m[:, 0].astype(_U64)
        b = m[:, n >> 1].astype(_U64)
        c = m[:, n - 1].astype(_U64)
        y = a + (b << _U64(8))
        z = _U64(n) + (c << _U64(2))
        return _shift_mix((y * K2) ^ (z * K0)) * K2
    return np.full(rows, K2, dtype=_U64)


def _len_17_to_32(m, n: int):
    mul = K2 + _U64(n * 2)
    a = _load64(m, 0) * K1
    b = _load64(m, 8)
    c = _load64(m, n - 8) * mul
    d = _load64(m, n - 16) * K2
    return _mix16(_rot(a + b, 43) + _rot(c, 30) + d, a + _rot(b + K2, 18) + c, mul)


def _len_33_to_64(m, n: int):
    mul = K2 + _U64(n * 2)
    a = _load64(m, 0) * K2
    b = _load64(m, 8)
    c = _load64(m, n - 8) * mul
    d = _load64(m, n - 16) * K2
    y = _rot(a + b, 43) + _rot(c, 30) + d
    z = _mix16(y, a + _rot(b + K2, 18) + c, mul)
    e = _load64(m, 16) * mul
    f = _load64(m, 24)
    g = (y + _load64(m, n - 32)) * mul
    h = (z + _load64(m, n - 24)) * mul
    return _mix16(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


def _weak32(m, at: int, seed_a, seed_b):
    w = _load64(m, at)
    x = _load64(m, at + 8)
    y = _load64(m, at + 16)
    z = _load64(m, at + 24)
    seed_a = seed_a + w
    seed_b = _rot(seed_b + seed_a + z, 21)
    c = seed_a
    seed_a = seed_a + x + y
    seed_b = seed_b + _rot(seed_a, 44)
    return seed_a + z, seed_b + c


def _len_65_plus(m, n: int):
    rows = m.shape[0]
    seed = _U64(81)
    x = np.full(rows, seed, dtype=_U64)
    y = np.full(rows, seed * K1 + _U64(113), dtype=_U64)
    z = _shift_mix(y * K2 + _U64(113)) * K2
    v0 = np.zeros(rows, dtype=_U64)
    v1 = np.zeros(rows, dtype=_U64)
    w0 = np.zeros(rows, dtype=_U64)
    w1 = np.zeros(rows, dtype=_U64)
    x = x * K2 + _load64(m, 0)
    end = ((n - 1) // 64) * 64
    last64 = end + ((n - 1) & 63) - 63
    at = 0
    while True:
        x = _rot(x + y + v0 + _load64(m, at + 8), 37) * K1
        y = _rot(y + v1 + _load64(m, at + 48), 42) * K1
        x ^= w1
        y = y + v0 + _load64(m, at + 40)
        z = _rot(z + w0, 33) * K1
        v0, v1 = _weak32(m, at, v1 * K1, x + w0)
        w0, w1 = _weak32(m, at + 32, z + w1, y + _load64(m, at + 16))
        x, z = z, x
        at += 64
        if at == end:
            break
    mul = K1 + ((z & _U64(0xFF)) << _U64(1))
    at = last64
    w0 = w0 + _U64((n - 1) & 63)
    v0 = v0 + w0
    w0 = w0 + v0
    x = _rot(x + y + v0 + _load64(m, at + 8), 37) * mul
    y = _rot(y + v1 + _load64(m, at + 48), 42) * mul
    x ^= w1 * _U64(9)
    y = y + v0 * _U64(9) + _load64(m, at + 40)
    z = _rot(z + w0, 33) * mul
    v0, v1 = _weak32(m, at, v1 * mul, x + w0)
    w0, w1 = _weak32(m, at + 32, z + w1, y + _load64(m, at + 16))
    return _mix16(_mix16(v0, w0, mul) + _shift_mix(y) * K0 + x, _mix16(v1, w1, mul) + z, mul)


def _hash_equal_length(m, n: int):
    if n <= 16:
        return _len_0_to_16(m, n)
    if n <= 32:
        return _len_17_to_32(m, n)
    if n <= 64:
        return _len_33_to_64(m, n)
    return _len_65_plus(m, n)


def fingerprint64_values(values) -> pd.Series:
    """Signed FarmHash Fingerprint64 of each string's UTF-8 bytes; NULL stays NULL."""
    s = pd.Series(values, dtype=object)
    out = np.zeros(len(s), dtype=np.int64)
    present = s.notna().to_numpy()
    encoded = [v.encode("utf-8") for v in s[present]]
    positions = np.flatnonzero(present)
    by_length: dict[int, list[int]] = {}
    for i, b in enumerate(encoded):
        by_length.setdefault(len(b), []).append(i)
    with np.errstate(over="ignore"):
        for n, members in by_length.items():
            buf = b"".join(encoded[i] for i in members)
            m = np.frombuffer(buf, dtype=np.uint8).reshape(len(members), n) if n else np.zeros((len(members), 0), np.uint8)
            out[positions[members]] = _hash_equal_length(m, n).view(np.int64)
    result = pd.Series(out, dtype="Int64")
    result[~present] = pd.NA
    return result


def _fingerprint64_batch(ids: pd.Series) -> pd.Series:
    return fingerprint64_values(ids)


@functools.cache
def _fingerprint64_udf():
    # Built on first use: a pandas UDF needs an active Spark session.
    return pandas_udf(_fingerprint64_batch, "long")


def fingerprint64(col) -> Column:
    """Column of signed 64-bit FarmHash fingerprints of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    return _fingerprint64_udf()(c)
