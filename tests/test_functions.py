import datetime as dt

from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.functions import forms
from rota.functions import text as X


def one_col(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_due_labels(spark):
    got = one_col(spark, [-3, -2, -1, 0, 1, 2, 40, None], "int", D.due_label)
    assert got == ["Due 3 days ago", "Due 2 days ago", "Due yesterday", "Due today", "Due tomorrow",
                   "Due in 2 days", "Due in 40 days", None]
    assert one_col(spark, [1, 0, -2], "int", D.cooldown_label) == [
        "Cooldown: 1 days", "Cooldown: 0 days", "Cooldown: -2 days"]


def test_lenient_dates(spark):
    texts = ["2024-1-20", "+002024-01-01", " 2024- 01 -05 ", "2024-02-30", "2024", "03/02/2024",
             "2024-01-15T10:00", "0000-01-01", "9999-12-31", "10000-01-01", "-0001-01-01", "2023-02-29",
             "2024-02-29", "", None]
    got = one_col(spark, texts, "string", D.lenient_date)
    assert got == [dt.date(2024, 1, 20), dt.date(2024, 1, 1), None, None, None, None, None, None,
                   dt.date(9999, 12, 31), None, None, None, dt.date(2024, 2, 29), None, None]
    got = one_col(spark, ["2024-01- 05", " 2024-01-05", "2024-01-05 \t"], "string", D.lenient_date)
    assert got == [dt.date(2024, 1, 5)] * 3


def test_checked_day_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), 45), (dt.date(2024, 1, 15), 2147483647),
                                (dt.date(1, 1, 5), -5), (dt.date(9999, 12, 30), 1)], "d date, n int")
    got = [r[0] for r in df.select(D.add_days_checked(F.col("d"), F.col("n"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(9999, 12, 31)]


def test_length_limits_and_cut(spark):
    values = ["x" * 255, "x" * 256, "x" * 255 + "   ", "é" * 255, "é" * 256, "x" * 254 + " y"]
    assert one_col(spark, values, "string", lambda c: X.too_long(c, 255)) == [
        False, True, False, False, True, True]
    assert [len(v) for v in one_col(spark, values[:3], "string", lambda c: X.fit(c, 255))] == [255, 256, 255]


def test_percent_decoding(spark):
    body = ["title=Caf%C3%A9+%26+more&cooldown=7", "a=%zz&b=%4", "x&title=&title=2", None]
    df = spark.createDataFrame([(b,) for b in body], "body string")
    rows = df.select(forms.form_names(F.col("body")).alias("n"), forms.form_values(F.col("body")).alias("v")).collect()
    assert rows[0].n == ["title", "cooldown"] and rows[0].v == ["Caf%C3%A9+%26+more", "7"]
    assert rows[1].v == ["%zz", "%4"]
    assert rows[2].n == ["x", "title", "title"] and rows[2].v == ["", "", "2"]
    assert rows[3].n == [""]
    counted = (df.select(forms.form_names(F.col("body")).alias("n"), forms.form_values(F.col("body")).alias("v"))
               .select(forms.field_count(F.col("n"), "title").alias("c"),
                       forms.field_value(F.col("n"), F.col("v"), "title").alias("t")).collect())
    assert [(r.c, r.t) for r in counted] == [(1, "Café & more"), (0, None), (2, None), (0, None)]
    assert one_col(spark, ["%2B12", "+12", "%31%32"], "string",
                   lambda c: X.percent_decode(c, plus_is_space=False)) == ["+12", "+12", "12"]
