"""Bit offsets of the one-hash bit-set visitor count.

The offset of an id is ``h mod bits`` with ``h = h * seed + code`` folded over
the characters of the id written in decimal, starting from 0. Reducing modulo
``bits`` after every step gives the same value as reducing the exact integer
once, and keeps every intermediate within a ``long``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 29
DEFAULT_SEED = 61


def bloom_offset(id_col: str | Column, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> Column:
    """Offset in ``[0, bits)`` of an id, from its decimal digits only."""
    if bits <= 0 or bits > (1 << 31):
        raise ValueError("bits must be in 1 .. 2**31")
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    chars = F.split(col.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(seed) + F.ascii(c).cast("long"), F.lit(bits).cast("long")),
    )
