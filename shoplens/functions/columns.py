"""Scalar column functions.

Every function returns a ``Column`` built from Spark's built-in expressions, so it
stays inside whole-stage code generation. Rounding is exact: ratios are computed in
integers and rounded half away from zero, never through a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import MONEY, RATE

# The three funnel stages, in funnel order. Event types are compared case-sensitively.
FUNNEL_STAGES = ("view", "cart", "purchase")



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_key(user_session, user_id) -> Column:
    """Session id: first 15 hex digits of md5(user_session || user_id) as an integer."""
    text = F.concat(_col(user_session), _col(user_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def category_level(code, i: int) -> Column:
    """Level ``i`` (1-based) of a dotted category code; null past the last level.

    An empty level, as in ``a..c``, stays an empty string.
    """
    return F.get(F.split(_col(code), "[.]"), i - 1)


def event_date(ts) -> Column:
    """Calendar day of a zone-free timestamp."""
    return F.to_date(_col(ts))


def event_month(ts) -> Column:
    """'yyyy-MM' of a zone-free timestamp, the fact table's partition value."""
    return F.date_format(_col(ts), "yyyy-MM")


def _div_half_away(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero, for integral num and den > 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def _hundredths_to_rate(hundredths: Column, dtype=RATE) -> Column:
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(dtype)


def percent(num, den) -> Column:
    """100 * num / den to two places (23/160 -> 14.38); 0 unless den is positive."""
    n, d = _col(num), _col(den)
    exact = _hundredths_to_rate(_div_half_away(n.cast("decimal(38,0)") * 10000, d))
    return F.when(d > 0, exact).otherwise(F.lit(Decimal("0.00")).cast(RATE))


def mean_of_count(total, n) -> Column:
    """Exact mean of an integer measure to two places; null when ``n`` is 0."""
    t, c = _col(total), _col(n)
    return F.when(c > 0, _hundredths_to_rate(_div_half_away(t.cast("decimal(38,0)") * 100, c)))


def mean_money(total, n, dtype=MONEY) -> Column:
    """Exact mean of a cents amount to whole cents; null when ``n`` is 0 or total is null."""
    t, c = _col(total), _col(n)
    cents = (t * 100).cast("decimal(38,0)")
    return F.when(c > 0, _hundredths_to_rate(_div_half_away(cents, c), dtype))


def duration_seconds(start, end) -> Column:
    """Seconds from start to end, rounded half away from zero."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return _div_half_away(micros, F.lit(1_000_000)).cast("long")


def count_type(event_type: str, type_col="event_type") -> Column:
    """Aggregate: number of rows whose type equals ``event_type`` exactly."""
    return F.count_if(_col(type_col) == F.lit(event_type))


def purchase_revenue(type_col="event_type", price_col="price") -> Column:
    """Row value summed as revenue: the price of a purchase, 0 for any other event.

    A purchase without a price contributes null, so a group made only of such rows
    sums to null while any other group gets a number.
    """
    return F.when(_col(type_col) == "purchase", _col(price_col)).otherwise(
        F.lit(Decimal("0.00")).cast(MONEY))


def present_text(c) -> Column:
    """The value, or null when it is null or the empty string."""
    return F.nullif(_col(c), F.lit(""))


def product_name(product_id) -> Column:
    """Display name 'Product <id>'."""
    return F.concat(F.lit("Product "), _col(product_id).cast("string"))


def category_label(level_1, level_2) -> Column:
    """'l1/l2' when both are present, else whichever is, else 'Uncategorized'."""
    joined = F.concat_ws("/", present_text(level_1), present_text(level_2))
    return F.coalesce(present_text(joined), F.lit("Uncategorized"))


def brand_label(brand_name) -> Column:
    """The brand name, or 'Unknown' when null or empty."""
    return F.coalesce(present_text(brand_name), F.lit("Unknown"))


# DuckDB text of the same exact rounding, used by the reference SQL of the queries:
# ``num * scale / den`` rounded half away from zero to two places, 0 unless den > 0.
def sql_rate(num: str, den: str, scale: int = 100) -> str:
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    h = f"sign({n}) * ((abs({n}) * {200 * scale} + {d}) // (2 * {d}))"
    return f"CASE WHEN {d} > 0 THEN CAST(CAST({h} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END"


def sql_percent(num: str, den: str) -> str:
    d = f"CAST({den} AS HUGEINT)"
    return f"CASE WHEN {d} > 0 THEN {sql_rate(num, den)} ELSE CAST(0 AS DECIMAL(18,2)) END"


def sql_mean_cents(total: str, n: str, dtype: str = "DECIMAL(10,2)") -> str:
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    h = f"sign({cents}) * ((abs({cents}) * 2 + {n}) // (2 * {n}))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({h} AS DECIMAL(38,0)) * 0.01 AS {dtype}) END"


def sql_session_key(uuid: str, user: str) -> str:
    return f"('0x' || substr(md5({uuid} || CAST({user} AS VARCHAR)), 1, 15))::BIGINT"
