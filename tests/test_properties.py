"""Parsing functions against plain-Python versions on generated texts, odd ones included."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablero.functions.dates import parse_due_date, parse_sales_timestamp
from tablero.functions.numbers import clean_money

MONEY_CHARS = st.sampled_from(list("0123456789.,-$() ") + ["M.N.", "abc", "é"])
DATE_CHARS = st.sampled_from(list("0123456789/-: T") + ["pendiente"])


def clean_money_reference(text):
    if text is None:
        return Decimal("0.0000")
    kept = re.sub(r"[^0-9.]", "", text)
    try:
        value = Decimal(kept)
    except InvalidOperation:
        return Decimal("0.0000")
    if not kept or kept.count(".") > 1 or abs(value) >= Decimal("1e14"):
        return Decimal("0.0000")
    return value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def due_date_reference(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})([ T]00:00:00)?", text)
    if m:
        year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
        if year == 0:
            return None
        try:
            return dt.date(year, int(m.group(2)), int(m.group(1)))
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})([ T]00:00:00)?", text)
    if m:
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None
    return None


def sales_date_reference(text):
    for pattern, order in ((r"(\d{4})-(\d{2})-(\d{2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")):
        m = re.fullmatch(pattern, text)
        if m:
            parts = dict(zip(order, map(int, m.groups())))
            try:
                return dt.datetime(parts["y"], parts["m"], parts["d"])
            except ValueError:
                return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", text)
    if m:
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            return None
    return None


def _spark_values(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.v for r in df.select(expr(F.col("t")).alias("v")).collect()]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.one_of(st.none(), st.lists(MONEY_CHARS, max_size=8).map("".join)), min_size=20, max_size=60))
def test_clean_money_matches_reference(spark, texts):
    assert _spark_values(spark, texts, clean_money) == [clean_money_reference(t) for t in texts]


def _dates():
    day = st.integers(0, 32).map(str)
    month = st.integers(0, 13).map(lambda m: f"{m:02d}" if m % 2 else str(m))
    year = st.sampled_from(["2024", "2023", "24", "99", "1999", "0000"])
    day_first = st.tuples(day, month, year, st.sampled_from(["", " 00:00:00", "T00:00:00", " 10:00:00"])).map(
        lambda p: f"{p[0]}/{p[1]}/{p[2]}{p[3]}")
    iso = st.tuples(st.sampled_from(["2024", "2023"]), st.integers(0, 13), st.integers(0, 32),
                    st.sampled_from(["", " 00:00:00", "T00:00:00", " 23:59:59"])).map(
        lambda p: f"{p[0]}-{p[1]:02d}-{p[2]:02d}{p[3]}")
    junk = st.lists(DATE_CHARS, max_size=10).map("".join)
    return st.one_of(day_first, iso, junk)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(st.lists(_dates(), min_size=20, max_size=60))
def test_due_dates_match_reference(spark, texts):
    assert _spark_values(spark, texts, parse_due_date) == [due_date_reference(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(st.lists(_dates(), min_size=20, max_size=60))
def test_sales_dates_match_reference(spark, texts):
    assert _spark_values(spark, texts, parse_sales_timestamp) == [sales_date_reference(t) for t in texts]


def _sales_rows():
    """Invented landed rows: few ids (so revisions and repeats occur), NULL dates, lines and amounts."""
    loaded = st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31))
    fecha = st.one_of(st.none(), st.datetimes(dt.datetime(2019, 1, 1), dt.datetime(2024, 12, 31)))
    amount = st.one_of(st.none(), st.integers(-500, 5000).map(lambda x: Decimal(x) / 4))
    line = st.sampled_from([None, "Tintas", "Resinas", "Barnices", "Tintas "])
    return st.lists(st.tuples(st.integers(1, 15), fecha, line, amount, loaded), min_size=1, max_size=40)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(_sales_rows())
def test_grid_invariants(spark, raw):
    from tablero.functions import periods as P
    from tablero.operators import heatmap as hm
    from tablero.operators.current import current_sales
    from tests import fixtures as fx

    # Rows equal in id and load time are copies of one another, as landed sales promise.
    raw = list({(vid, ld): (vid, f, ln, amt, ld) for vid, f, ln, amt, ld in raw}.values())
    rows = [(vid, "f.csv", None, f, None, None, "Ana", ln, amt, amt, ld, None) for vid, f, ln, amt, ld in raw]
    sales = current_sales(fx.ventas(spark, rows))
    latest = {}
    for vid, f, ln, amt, ld in raw:
        if vid not in latest or ld >= latest[vid][3]:
            latest[vid] = (f, ln, amt, ld)
    dated = [(f, ln, amt) for f, ln, amt, _ in latest.values() if f is not None]
    expected_total = sum((amt or Decimal(0)) for _, _, amt in dated)
    for grain in (P.MONTHLY, P.QUARTERLY, P.ANNUAL):
        grid = hm.grid(sales, grain).collect()
        periods = {(r.anio, r.slot) for r in grid}
        lines = {r.linea for r in grid}
        assert len(grid) == len(periods) * len(lines)
        assert sum((r.importe for r in grid), Decimal(0)) == expected_total
