"""Display text: exact two-decimal rounding, browser number text, UTC day text."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from marketlake.functions.text import day_text, two_decimal_text, with_number_text


def fixed_two(x):
    """Exact version: round the exact binary value, halves away from zero, keep the sign."""
    if x is None or math.isnan(x):
        return None
    q = Decimal(abs(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=Context(prec=400))
    return ("-" if x < 0 else "") + f"{q:.2f}"


def browser_number(x):
    """Brute-force version: the number text a browser prints, from Python's shortest digits."""
    if x is None or math.isnan(x):
        return None
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    r = repr(abs(x))
    if "e" in r:
        m, e = r.split("e")
        e = int(e)
    else:
        m, e = r, 0
    ip, _, fp = m.partition(".")
    digits = (ip + fp).lstrip("0")
    lead = len(ip + fp) - len((ip + fp).lstrip("0"))
    n = len(ip) + e - lead
    digits = digits.rstrip("0")
    k = len(digits)
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e1 = n - 1
        body = digits[0] + ("." + digits[1:] if k > 1 else "") + "e" + ("+" if e1 >= 0 else "-") + str(abs(e1))
    return sign + body


EDGE = [1.005, 2.675, 0.125, -0.125, 1234.5, -0.001, 0.0, -0.0, 0.5, 0.015, 0.045, 207.565, 1300.0,
        12345678.0, 2e-7, 0.001, 1.5e-7, 0.1 + 0.2, 1e21, 1.2345678901234568e20, 123.456, 1e-6,
        0.000001234, 2.82879384806159e17, 5e-324, 1.5e-323, 2.2e-308, 4.9e13 + 0.125, 100000000000000.125, 2.0 ** 52 - 0.5,
        0.995, 99.995, 4503599627370495.5, 1.2345678901234567e20, 2.0 ** 62, 2.0 ** 63, -2.0 ** 64, 1.7976931348623157e308, 1e300,
        float("nan"), None]


def _values():
    rng = random.Random(7)
    vals = list(EDGE)
    for _ in range(3000):
        scale = 10 ** rng.randint(-3, 8)
        vals.append(round(rng.uniform(-1, 1) * scale, rng.randint(0, 6)))
        vals.append(rng.uniform(-1, 1) * scale)
    return vals


def test_two_decimal_text_matches_exact_rounding(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select("x", two_decimal_text("x").alias("t")).collect()
    for row in got:
        assert row.t == fixed_two(row.x), row


def test_number_text_matches_browser_text(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = with_number_text(df, {"t": "x"}).collect()
    for row in got:
        assert row.t == browser_number(row.x), row


def test_infinity_is_written_out(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),)], "x double")
    got = with_number_text(df.withColumn("two", two_decimal_text("x")), {"t": "x"}).collect()
    assert [(r.two, r.t) for r in got] == [("Infinity", "Infinity"), ("-Infinity", "-Infinity")]


def test_day_text_is_the_utc_day(spark):
    # Midnight in Seoul is 15:00 UTC of the previous day.
    seoul_midnight = dt.datetime(2025, 1, 1, 15, 0)
    df = spark.createDataFrame([(seoul_midnight,), (None,), (dt.datetime(2025, 1, 2, 0, 0),)], "d timestamp")
    got = [r.t for r in df.select(day_text("d").alias("t")).collect()]
    assert got == ["2025-01-01", "", "2025-01-02"]
