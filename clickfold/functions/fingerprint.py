"""64-bit FarmHash Fingerprint64 of UTF-8 text, as a Spark column function.

The dimension keys of the event fact are the absolute value of the FarmHash
Fingerprint64 of a text. Spark has no built-in for that hash, so it runs here as
an Arrow UDF: each Arrow batch of strings is hashed with vectorised NumPy
arithmetic over the batch's offset and data buffers, so no Python object is
created per row. Unsigned 64-bit arithmetic wraps modulo 2**64 in NumPy, which
is the arithmetic the algorithm is defined in.

The algorithm is the public FarmHash "na" 64-bit hash (the one behind
Fingerprint64), split by input length: 0-16, 17-32, 33-64 and longer inputs,
the last processed in 64-byte blocks.
"""

from __future__ import annotations

import sys
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickfold.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

# The three 64-bit multiplier constants of the FarmHash/CityHash family.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)

_U64 = np.uint64
_BYTE_LANES8 = np.arange(8, dtype=np.int64)
_BYTE_LANES4 = np.arange(4, dtype=np.int64)


def _rot(v: np.ndarray, shift: int) -> np.ndarray:
    return (v >> _U64(shift)) | (v << _U64(64 - shift))


def _shift_mix(v: np.ndarray) -> np.ndarray:
    return v ^ (v >> _U64(47))


def _len16(u: np.ndarray, v: np.ndarray, mul: np.ndarray) -> np.ndarray:
    a = (u ^ v) * mul
    a ^= a >> _U64(47)
    b = (v ^ a) * mul
    b ^= b >> _U64(47)
    return b * mul


class _Bytes:
    """Little-endian word loads at arbitrary byte positions of one data buffer."""

    def __init__(self, data: np.ndarray):
        # Eight zero bytes of padding keep every gather inside the array.
        self.data = np.concatenate([data, np.zeros(8, dtype=np.uint8)])

    def u64(self, pos: np.ndarray) -> np.ndarray:
        raw = self.data[pos[:, None] + _BYTE_LANES8]
        return np.ascontiguousarray(raw).view("<u8").ravel().astype(np.uint64)

    def u32(self, pos: np.ndarray) -> np.ndarray:
        raw = self.data[pos[:, None] + _BYTE_LANES4]
        return np.ascontiguousarray(raw).view("<u4").ravel().astype(np.uint64)

    def u8(self, pos: np.ndarray) -> np.ndarray:
        return self.data[pos].astype(np.uint64)


def _hash_0_to_16(b: _Bytes, s: np.ndarray, n: np.ndarray) -> np.ndarray:
    out = np.full(len(s), K2, dtype=np.uint64)
    ln = n.astype(np.uint64)
    m = n >= 8
    if m.any():
        ss, ll, nn = s[m], ln[m], n[m]
        mul = K2 + ll * _U64(2)
        a = b.u64(ss) + K2
        bb = b.u64(ss + nn - 8)
        c = _rot(bb, 37) * mul + a
        d = (_rot(a, 25) + bb) * mul
        out[m] = _len16(c, d, mul)
    m = (n >= 4) & (n < 8)
    if m.any():
        ss, ll, nn = s[m], ln[m], n[m]
        mul = K2 + ll * _U64(2)
        a = b.u32(ss)
        out[m] = _len16(ll + (a << _U64(3)), b.u32(ss + nn - 4), mul)
    m = (n > 0) & (n < 4)
    if m.any():
        ss, ll, nn = s[m], ln[m], n[m]
        a = b.u8(ss)
        bb = b.u8(ss + (nn >> 1))
        c = b.u8(ss + nn - 1)
        y = a + (bb << _U64(8))
        z = ll + (c << _U64(2))
        out[m] = _shift_mix((y * K2) ^ (z * K0)) * K2
    return out


def _hash_17_to_32(b: _Bytes, s: np.ndarray, n: np.ndarray) -> np.ndarray:
    mul = K2 + n.astype(np.uint64) * _U64(2)
    a = b.u64(s) * K1
    bb = b.u64(s + 8)
    c = b.u64(s + n - 8) * mul
    d = b.u64(s + n - 16) * K2
    return _len16(_rot(a + bb, 43) + _rot(c, 30) + d, a + _rot(bb + K2, 18) + c, mul)


def _hash_33_to_64(b: _Bytes, s: np.ndarray, n: np.ndarray) -> np.ndarray:
    mul = K2 + n.astype(np.uint64) * _U64(2)
    a = b.u64(s) * K2
    bb = b.u64(s + 8)
    c = b.u64(s + n - 8) * mul
    d = b.u64(s + n - 16) * K2
    y = _rot(a + bb, 43) + _rot(c, 30) + d
    z = _len16(y, a + _rot(bb + K2, 18) + c, mul)
    e = b.u64(s + 16) * mul
    f = b.u64(s + 24)
    g = (y + b.u64(s + n - 32)) * mul
    h = (z + b.u64(s + n - 24)) * mul
    return _len16(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


def _weak32(b: _Bytes, s: np.ndarray, a: np.ndarray, c_: np.ndarray):
    """Weak 32-byte hash of the block at s with seeds a and c_; returns a pair."""
    w = b.u64(s)
    x = b.u64(s + 8)
    y = b.u64(s + 16)
    z = b.u64(s + 24)
    a = a + w
    c_ = _rot(c_ + a + z, 21)
    keep = a
    a = a + x
    a = a + y
    c_ = c_ + _rot(a, 44)
    return a + z, c_ + keep


def _hash_over_64(b: _Bytes, s: np.ndarray, n: np.ndarray) -> np.ndarray:
    # Rows are processed longest first, so the rows still looping are a prefix.
    order = np.argsort(-n, kind="stable")
    s, n = s[order], n[order]
    blocks = (n - 1) // 64
    cnt = len(s)
    seed = _U64(81)
    x = np.full(cnt, seed, dtype=np.uint64)
    y = np.full(cnt, seed * K1 + _U64(113), dtype=np.uint64)
    z = _shift_mix(y * K2 + _U64(113)) * K2
    v0 = np.zeros(cnt, dtype=np.uint64)
    v1 = np.zeros(cnt, dtype=np.uint64)
    w0 = np.zeros(cnt, dtype=np.uint64)
    w1 = np.zeros(cnt, dtype=np.uint64)
    x = x * K2 + b.u64(s)
    pos = s.copy()
    for k in range(int(blocks.max())):
        m = int(np.count_nonzero(blocks > k))
        p = pos[:m]
        xx = _rot(x[:m] + y[:m] + v0[:m] + b.u64(p + 8), 37) * K1
        yy = _rot(y[:m] + v1[:m] + b.u64(p + 48), 42) * K1
        xx ^= w1[:m]
        yy = yy + v0[:m] + b.u64(p + 40)
        zz = _rot(z[:m] + w0[:m], 33) * K1
        nv0, nv1 = _weak32(b, p, v1[:m] * K1, xx + w0[:m])
        nw0, nw1 = _weak32(b, p + 32, zz + w1[:m], yy + b.u64(p + 16))
        # The block ends by swapping z and x.
        x[:m], z[:m], y[:m] = zz, xx, yy
        v0[:m], v1[:m], w0[:m], w1[:m] = nv0, nv1, nw0, nw1
        pos[:m] = p + 64
    mul = K1 + ((z & _U64(0xFF)) << _U64(1))
    last = s + n - 64
    tail = ((n - 1) & 63).astype(np.uint64)
    w0 = w0 + tail
    v0 = v0 + w0
    w0 = w0 + v0
    x = _rot(x + y + v0 + b.u64(last + 8), 37) * mul
    y = _rot(y + v1 + b.u64(last + 48), 42) * mul
    x ^= w1 * _U64(9)
    y = y + v0 * _U64(9) + b.u64(last + 40)
    z = _rot(z + w0, 33) * mul
    v0, v1 = _weak32(b, last, v1 * mul, x + w0)
    w0, w1 = _weak32(b, last + 32, z + w1, y + b.u64(last + 16))
    out = _len16(
        _len16(v0, w0, mul) + _shift_mix(y) * K0 + x,
        _len16(v1, w1, mul) + z,
        mul,
    )
    result = np.empty(cnt, dtype=np.uint64)
    result[order] = out
    return result


def fingerprint64_buffers(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Fingerprint64 of each string given Arrow-style offsets and UTF-8 bytes.

    Returns signed 64-bit values, one per string (offsets has one more entry).
    """
    starts = offsets[:-1].astype(np.int64)
    lens = (offsets[1:] - offsets[:-1]).astype(np.int64)
    out = np.empty(len(starts), dtype=np.uint64)
    b = _Bytes(data)
    with np.errstate(over="ignore"):
        for lo, hi, fn in (
            (0, 16, _hash_0_to_16),
            (17, 32, _hash_17_to_32),
            (33, 64, _hash_33_to_64),
        ):
            m = (lens >= lo) & (lens <= hi)
            if m.any():
                out[m] = fn(b, starts[m], lens[m])
        m = lens > 64
        if m.any():
            out[m] = _hash_over_64(b, starts[m], lens[m])
    return out.view(np.int64)


def fingerprint64_arrow(arr: pa.Array) -> pa.Array:
    """Fingerprint64 of an Arrow string array, null where the input is null."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    arr = arr.cast(pa.large_string())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64, count=n + 1, offset=arr.offset * 8)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    values = fingerprint64_buffers(offsets, data)
    return pa.array(values, type=pa.int64(), mask=arr.is_null().to_numpy(zero_copy_only=False))


def fingerprint64_text(text: str) -> int:
    """Fingerprint64 of one Python string, as a signed 64-bit integer."""
    raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    return int(fingerprint64_buffers(np.array([0, len(raw)], dtype=np.int64), raw)[0])


@F.arrow_udf(LongType())
def _abs_fingerprint_udf(text: pa.Array) -> pa.Array:
    values = fingerprint64_arrow(text)
    # abs() of the smallest long has no positive counterpart; it keeps its bits.
    return pa.compute.abs(values)


@F.arrow_udf(LongType())
def _fingerprint_udf(text: pa.Array) -> pa.Array:
    return fingerprint64_arrow(text)


def farm_fingerprint(text: Column | str) -> Column:
    """Signed FarmHash Fingerprint64 of a string column; null stays null."""
    return _fingerprint_udf(text)


def abs_farm_fingerprint(text: Column | str) -> Column:
    """Absolute FarmHash Fingerprint64 of a string column: the surrogate-key hash."""
    return _abs_fingerprint_udf(text)
