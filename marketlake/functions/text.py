"""Display text of prices, rates, volumes and days, built from Spark functions.

* ``two_decimal_text``  rounds the exact binary value of a double to cents, halves
  away from zero, with no thousands separator (1.005 -> "1.00", 0.125 -> "0.13",
  -0.001 -> "-0.00"). Spark's ``round`` and ``format_number`` round the decimal
  text instead, which differs on values like 1.005.
* ``with_number_text``  writes numbers the way a browser prints them: whole
  numbers without decimals (1300, 12345678), other values as the shortest
  decimal that reads back to the same double, plain between 1e-6 and 1e21, else
  like 1.5e-7. It is a DataFrame transform: the text is derived in a few
  projection steps, so no intermediate expression is repeated inside another.
* ``day_text``  the yyyy-MM-dd day of an instant in UTC, '' when missing.

The exact rounding takes off the whole part, which is exact, and splits the rest
times 100 into the rounded product and its exact error term (Veltkamp splitting with
2^27 + 1, then Dekker's two-product).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.values import nan_to_null, utc_day

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves
_GROUP = 1_000_000_000
_LEAST_NORMAL = 2.2250738585072014e-308


def two_decimal_text(c: str | Column) -> Column:
    """Two-decimal text of a double, rounding its exact value; NULL and NaN give NULL."""
    x = nan_to_null(c)
    a = F.abs(x)
    part = a % F.lit(1.0)  # exact, and so is what is left
    whole = a - part
    p = part * F.lit(100.0)
    s = part * F.lit(_SPLITTER)
    hi = s - (s - part)
    err = (hi * F.lit(100.0) - p) + (part - hi) * F.lit(100.0)
    rest = p % F.lit(1.0)
    up = (rest > F.lit(0.5)) | ((rest == F.lit(0.5)) & (err >= F.lit(0.0)))
    cents = (p - rest + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))).cast(T.IntegerType())
    carried = whole + F.when(cents == 100, F.lit(1.0)).otherwise(F.lit(0.0))
    text = F.concat(_whole_text(carried), F.lit("."), F.lpad((cents % 100).cast(T.StringType()), 2, "0"))
    sign = F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, F.when(a == F.lit(float("inf")), F.lit("Infinity")).otherwise(text)))


def _whole_text(a: Column) -> Column:
    """All digits of a whole, non-negative double. Beyond 2^62 it is a smaller whole number
    times a power of two, multiplied out in groups of nine digits, lowest first."""
    power = F.greatest(F.lit(0), F.floor(F.log2(a)) - 60)
    start = (a / F.pow(F.lit(2.0), power)).cast("long")

    def times(groups: Column, step: Column) -> Column:
        factor = F.pow(F.lit(2.0), F.least(F.lit(29), power - 29 * step)).cast("long")

        def add(acc: Column, group: Column) -> Column:
            value = group * factor + acc["carry"]
            low = value % _GROUP
            return F.struct(F.round((value - low) / _GROUP).cast("long").alias("carry"), F.array_append(acc["out"], low).alias("out"))

        return F.aggregate(groups, F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<long>").alias("out")), add,
                           lambda acc: F.array_append(acc["out"], acc["carry"]))

    high = F.round((start - start % _GROUP) / _GROUP).cast("long")
    first = F.array(start % _GROUP, high % _GROUP, F.round((high - high % _GROUP) / _GROUP).cast("long"))
    groups = F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(power / 29)), first, times)
    long_text = F.array_join(F.transform(F.reverse(groups), lambda g: F.lpad(g.cast("string"), 9, "0")), "")
    return F.when(a < F.lit(2.0 ** 62), a.cast("long").cast("string")).otherwise(F.regexp_replace(long_text, "^0+", ""))


def day_text(ts: str | Column) -> Column:
    """yyyy-MM-dd of the UTC day of an instant, or '' when it is missing."""
    return F.coalesce(utc_day(ts).cast(T.StringType()), F.lit(""))


def _with(df: DataFrame, **cols: Column) -> DataFrame:
    return df.withColumns(cols)


def _digits_and_point(df: DataFrame, text: str, p: str) -> DataFrame:
    """Add ``{p}_digits`` and ``{p}_point``: the significant digits of a positive
    number's text and its decimal point position (number = 0.DIGITS x 10^point).
    Accepts Java's ``1.2345E7`` and ``0.001`` forms and Formatter's ``1.2345e+07``."""
    u = F.upper(F.col(text))
    df = _with(df, **{f"{p}_u": u})
    u = F.col(f"{p}_u")
    has_exp = F.instr(u, "E") > 0
    df = _with(df, **{
        f"{p}_m": F.when(has_exp, F.substring_index(u, "E", 1)).otherwise(u),
        f"{p}_e": F.when(has_exp, F.substring_index(u, "E", -1).cast(T.IntegerType())).otherwise(F.lit(0)),
    })
    m = F.col(f"{p}_m")
    df = _with(df, **{
        f"{p}_i": F.substring_index(m, ".", 1),
        f"{p}_f": F.when(F.instr(m, ".") > 0, F.substring_index(m, ".", -1)).otherwise(F.lit("")),
    })
    df = _with(df, **{f"{p}_j": F.concat(F.col(f"{p}_i"), F.col(f"{p}_f"))})
    df = _with(df, **{f"{p}_nl": F.regexp_replace(F.col(f"{p}_j"), "^0+", "")})
    return _with(df, **{
        f"{p}_digits": F.regexp_replace(F.col(f"{p}_nl"), "0+$", ""),
        f"{p}_point": F.length(F.col(f"{p}_i")) + F.col(f"{p}_e")
        - (F.length(F.col(f"{p}_j")) - F.length(F.col(f"{p}_nl"))),
    })


def with_number_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add text columns ``{target: source}``: each double written as a browser
    prints a number; NULL and NaN give NULL.

    Java's text of a double is the shortest round-trip decimal except in rare
    cases with 17 or more digits, so for long texts 15 and 16 significant
    digits are tried first and kept when they read back to the same value.
    """
    helpers = []
    for i, (target, source) in enumerate(columns.items()):
        p = f"_nt{i}"
        helpers.append(p)
        df = _with(df, **{f"{p}_x": nan_to_null(source)})
        x = F.col(f"{p}_x")
        df = _with(df, **{f"{p}_a": F.abs(x)})
        a = F.col(f"{p}_a")
        df = _with(df, **{f"{p}_java": a.cast(T.StringType())})
        java = F.col(f"{p}_java")
        df = _with(df, **{f"{p}_long": F.length(F.regexp_replace(java, "[^0-9]", "")) >= 16})
        long_text = F.col(f"{p}_long")
        # The shorter candidates are formatted only for long texts.
        df = _with(df, **{f"{p}_d15": F.when(long_text, F.format_string("%.14e", a)),
                          f"{p}_d16": F.when(long_text, F.format_string("%.15e", a))})
        d15, d16 = F.col(f"{p}_d15"), F.col(f"{p}_d16")
        # Below the normal range Java's text can be longer than needed, whatever its length.
        tiny = [F.format_string(f"%.{k}e", a) for k in range(15)]
        shortest = F.coalesce(*[F.when(t.try_cast(T.DoubleType()) == a, t) for t in tiny], java)
        df = _with(df, **{f"{p}_s": F.when((a > 0) & (a < F.lit(_LEAST_NORMAL)), shortest)
                          .when(long_text & (d15.try_cast(T.DoubleType()) == a), d15)
                          .when(long_text & (d16.try_cast(T.DoubleType()) == a), d16)
                          .otherwise(java)})
        df = _digits_and_point(df, f"{p}_s", p)
        digits, n = F.col(f"{p}_digits"), F.col(f"{p}_point")
        df = _with(df, **{f"{p}_k": F.length(digits)})
        k = F.col(f"{p}_k")
        e = n - 1
        exp_text = F.concat(digits.substr(F.lit(1), F.lit(1)),
                            F.when(k > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(400))))
                            .otherwise(F.lit("")),
                            F.lit("e"), F.when(e >= 0, F.lit("+")).otherwise(F.lit("-")),
                            F.abs(e).cast(T.StringType()))
        plain = (F.when((k <= n) & (n <= 21), F.concat(digits, F.repeat(F.lit("0"), n - k)))
                 .when((n > 0) & (n <= 21), F.concat(digits.substr(F.lit(1), n), F.lit("."),
                                                      digits.substr(n + 1, F.lit(400))))
                 .when((n > -6) & (n <= 0), F.concat(F.lit("0."), F.repeat(F.lit("0"), -n), digits))
                 .otherwise(exp_text))
        sign = F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit(""))
        df = _with(df, **{target: F.when(x.isNull(), F.lit(None).cast(T.StringType()))
                          .when(a == F.lit(0.0), F.lit("0"))
                          .when(a == F.lit(float("inf")), F.concat(sign, F.lit("Infinity")))
                          .otherwise(F.concat(sign, plain))})
    return df.drop(*[c for c in df.columns if any(c.startswith(p + "_") for p in helpers)])
