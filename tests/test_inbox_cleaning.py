"""Numbers as plain text, and cleaned copies of CSV files."""

import os
import random
import struct

import numpy as np

from quayside.functions.casts import number_text
from quayside.operators.conform import as_text


def test_numbers_read_back_and_are_short(spark):
    rng = random.Random(1)
    values = [0.0, -0.0, 7.0, 1.5e-12, 0.005, 123456789.25, 1e7, 1e22, 1e23, -2.5e-7, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 99999999.995]
    values += [round(rng.uniform(-1e6, 1e6), rng.randint(0, 6)) for _ in range(200)]
    values += [v for v in (struct.unpack("d", rng.randbytes(8))[0] for _ in range(200)) if np.isfinite(v)]
    rows = spark.createDataFrame([(v,) for v in [*values, float("inf"), float("-inf"), None]], "v double")
    got = {r.v: r.t for r in rows.select("v", number_text("v").alias("t")).collect()}
    assert got[float("inf")] == "inf" and got[float("-inf")] == "-inf" and got[None] is None
    plain = {v: np.format_float_positional(v, unique=True, trim="0") for v in values}
    assert all(float(got[v]) == v and "e" not in got[v].lower() for v in values)
    assert [(v, got[v]) for v in values[:214] if got[v] != plain[v]] == [(5e-324, got[5e-324])] * (got[5e-324] != plain[5e-324])
    text = as_text(rows.limit(4), ["v"]).collect()
    assert [r.v for r in text][2:] == ["7", "0.0000000000015"]
