import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablero.functions import formatting as fmt
from tablero.functions.dates import parse_due_date, parse_sales_timestamp
from tablero.functions.numbers import clean_money, plain_decimal, rounded_ratio, signed_money, whole_number
from tablero.functions.text import fold_name, lower_name, snake_name


def _eval(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r.y for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_clean_money_loses_sign(spark):
    texts = ["$1,234.50", "-500", "(75.00)", "1.2.3", "abc", None, "1.234,56", "$100.00 M.N."]
    assert _eval(spark, texts, clean_money) == [Decimal(x) for x in
                                                ("1234.5", "500", "75", "0", "0", "0", "1.2346", "0")]


def test_signed_money(spark):
    assert _eval(spark, ["-500.00", "(75.00)", "$ 20", " -$5"], signed_money) == [
        Decimal("-500"), Decimal("-75"), Decimal("20"), Decimal("-5")]


def test_plain_decimal_and_whole_number(spark):
    assert _eval(spark, ["1,234.56", "-12.5", "$5", "2024.0", "7"], plain_decimal) == [
        None, Decimal("-12.5"), None, Decimal("2024"), Decimal("7")]
    assert _eval(spark, ["2024.0", "2024.5", "13", "x"], whole_number) == [2024, None, 13, None]


def test_sales_dates_are_month_first(spark):
    got = _eval(spark, ["03/04/2024", "2024-04-03", "2024-04-03 10:30:00", "2024-02-30", "13/01/2024",
                        "sin fecha"], parse_sales_timestamp)
    assert got == [dt.datetime(2024, 3, 4), dt.datetime(2024, 4, 3), dt.datetime(2024, 4, 3, 10, 30),
                   None, None, None]


def test_due_dates_are_day_first(spark):
    got = _eval(spark, ["03/04/2024", "5/7/25", "2025-07-15", "15/07/2025 00:00:00", "2025-07-15T00:00:00",
                        "30/02/2024", "pendiente"], parse_due_date)
    assert got == [dt.date(2024, 4, 3), dt.date(2025, 7, 5), dt.date(2025, 7, 15), dt.date(2025, 7, 15),
                   dt.date(2025, 7, 15), None, None]


def test_header_styles():
    assert snake_name(" Línea de Negocio ") == "linea_de_negocio"
    assert snake_name("Año") == "ano"
    assert fold_name(" Línea Producto ") == "linea producto"
    assert lower_name(" Línea ") == "línea"
    for f in (snake_name, fold_name, lower_name):
        assert f(f("  Valor USD ")) == f("  Valor USD ")


def test_display_formats(spark):
    assert _eval(spark, ["1234.5", "-5"], lambda c: fmt.money_text(c.cast("decimal(18,4)"))) == [
        "$1,234.50", "$-5.00"]
    assert _eval(spark, ["12.25", "-0.04"], lambda c: fmt.percent_text(c.cast("decimal(18,4)"))) == [
        "12.2%", "-0.0%"]


def test_year_zero_does_not_exist(spark):
    assert _eval(spark, ["1/01/0000", "0000-01-01"], parse_due_date) == [None, None]
    assert _eval(spark, ["1/01/0000", "0000-01-01 00:00:00"], parse_sales_timestamp) == [None, None]


def test_whole_number_reads_the_fraction_of_the_text(spark):
    assert _eval(spark, ["2024.00001", "2024.000000", "-3.0", "12.5", "x"], whole_number) == [None, 2024, -3, None, None]


def test_ratio_is_rounded_once_and_half_even(spark):
    rows = [("12.34500001", "100"), ("12.345", "100"), ("12.355", "100"), ("-12.345", "100"), ("-12.3450001", "100"), ("1", "0"),
            ("2", "-3"), ("99999999999999999999.9999", "0.0001")]
    df = spark.createDataFrame(rows, "a string, b string").selectExpr("cast(a as decimal(28,8)) a", "cast(b as decimal(28,4)) b")
    found = [row.y for row in df.select(rounded_ratio(F.col("a") * 100, F.col("b"), 2).alias("y")).collect()]
    assert found[:7] == [None if x is None else Decimal(x) for x in ("12.35", "12.34", "12.36", "-12.34", "-12.35", None, "-66.67")]


def test_a_final_line_break_is_no_number_or_date(spark):
    assert _eval(spark, ["12.5\n", "7\r\n"], plain_decimal) == [None, None]
    assert _eval(spark, ["2024\n", "2024.0\n"], whole_number) == [None, None]
    assert _eval(spark, ["03/04/2024\n", "2024-04-03\n", "2024-04-03 10:30:00\n"], parse_sales_timestamp) == [None] * 3
    assert _eval(spark, ["3/4/2024\n", "2024-04-03\n", "2024-04-03T00:00:00\n"], parse_due_date) == [None] * 3
