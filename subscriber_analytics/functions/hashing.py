"""A 32-bit text hash that matches the JVM's ``String.hashCode``.

The hash folds ``h = 31 * h + u`` modulo 2^32 over the UTF-16 code units of the
text and reads the result as a signed int. Spark's own ``hash`` is Murmur3, a
different function, so the fold is written with ``aggregate`` over the
characters. Characters outside the Basic Multilingual Plane count as their two
surrogate units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32


def java_string_hash(text: Column) -> Column:
    chars = F.split(text, "")
    code_points = F.transform(chars, lambda ch: F.ascii(ch).cast("long"))

    def step(h: Column, cp: Column) -> Column:
        v = cp - 0x10000
        high = F.lit(0xD800) + F.shiftright(v, 10)
        low = F.lit(0xDC00) + F.pmod(v, F.lit(1024))
        one_unit = F.pmod(h * 31 + cp, F.lit(_MOD))
        two_units = F.pmod(F.pmod(h * 31 + high, F.lit(_MOD)) * 31 + low, F.lit(_MOD))
        return F.when(cp < 0x10000, one_unit).otherwise(two_units)

    folded = F.aggregate(code_points, F.lit(0).cast("long"), step)
    return F.when(folded >= (1 << 31), folded - _MOD).otherwise(folded).cast("int")
