"""User-logic hooks and line parsers on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.lines import (mean_between, parse_csv_lines, person_faults, split_lines, to_entities)
from tessera.operators.extend import apply_flat_map, apply_scalar, combine_per_key, compose, run_sql


def test_apply_scalar_equals_builtin(spark):
    df = spark.createDataFrame([("a", "b"), ("c", None)], "x string, y string")
    out = apply_scalar(df, lambda x, y: x + " " + y, ["x", "y"], "z", "string")
    assert [r.z for r in out.orderBy("x").collect()] == [r.z for r in df.select(
        F.concat("x", F.lit(" "), "y").alias("z")).orderBy(F.col("z").asc_nulls_last()).collect()]


def test_flat_map_equals_explode(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, t string")
    out = apply_flat_map(df, lambda r: ({"id": r["id"], "w": w} for w in r["t"].split()), "id long, w string")
    builtin = df.select("id", F.explode(F.filter(F.split("t", " "), lambda w: w != "")).alias("w"))
    assert sorted(out.collect()) == sorted(builtin.collect())


def test_combine_per_key_equals_avg(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), (F.col("id") * 0.5).alias("v")).repartition(5)
    out = combine_per_key(df, ["k"], "v", lambda s: {"s": float(s.sum()), "n": float(s.count())},
                          {"s": "sum", "n": "sum"}, lambda s, n: s / n, "mean")
    expected = {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert {r.k: round(r.mean, 9) for r in out.collect()} == {k: round(v, 9) for k, v in expected.items()}


def test_compose_and_run_sql(spark):
    df = spark.range(10)
    out = compose(df, lambda d: d.where("id > 2"), lambda d: d.withColumn("sq", F.col("id") * F.col("id")))
    sql = run_sql(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE sq > :m", {"nums": out},
                  {"t": "nums", "m": 10})
    assert sql.first().n == 6


def test_split_and_parse_lines(spark):
    df = spark.createDataFrame([('KS,F,1923,"Dorothy",654,11/28/2016\r',)], "value string")
    assert tuple(split_lines(df, ["state", "gender", "year", "name", "number", "created_date"]).first()) == \
        ("KS", "F", "1923", "Dorothy", "654", "11/28/2016")
    parsed = parse_csv_lines(spark.createDataFrame([("KS,F,1923,Dorothy,654,11/28/2016",)], "value string"),
                             "state string, gender string, year date, name string, number int, created_date date",
                             year_field=2).first()
    assert parsed.year == dt.date(1923, 1, 1) and parsed.created_date == dt.date(1923, 1, 1) and parsed.number == 654
    quoted = parse_csv_lines(spark.createDataFrame([('"Doe, Jo",1950',)], "value string"), "name string, born date", year_field=1)
    assert tuple(quoted.first()) == ("Doe, Jo", dt.date(1950, 1, 1))


def test_entities_take_second_token_as_last_name(spark):
    df = spark.createDataFrame([("1,John Quincy Adams,1825,1829,DR,MA,1767-7-11",)], "value string")
    r = to_entities(df).first()
    assert (r.first_name, r.last_name, r.start_year, r.date_of_birth) == ("John", "Quincy", 1825, dt.date(1767, 7, 11))


def test_person_faults(spark):
    cases = {"1,Ann,30": [], "3,Al,4,,": [], "2,Bo": ["2,Bo"], "": [""], "1,a,2,b": ["1,a,2,b"],
             "x,B0b,y": ["Invalid data type for id: x", "Invalid name format: B0b"],
             "1,,3": ["Invalid data type for name: ", "Invalid name format: "],
             "9999999999,Ann,1": ["Invalid data type for id: 9999999999"], "1,Ann,3.5": ["Invalid data type for age: 3.5"]}
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    assert {r.value: r.e for r in df.select("value", person_faults("value").alias("e")).collect()} == cases


def test_mean_between_leaves_out_both_ends_and_invalid_rows(spark):
    df = spark.createDataFrame([("2024-01-01", "a", "1"), ("2024-01-02", "a", "3"), ("2024-01-03", "a", "5"),
                                ("2024-1-2", "a", "9"), ("2024-01-02", "", "2"), ("2024-01-02", "b", "x"),
                                ("2024-01-02", "b", "4"), ("2024-01-02", " b", "1e1"), (None, None, None)],
                               "date string, name string, value string")
    out = {r.name: r.average_value for r in mean_between(df, "2024-01-01", "2024-01-03").collect()}
    assert out == {"a": 3.0, "b": 4.0, " b": 10.0}


def test_format_helpers(spark):
    from tessera.functions.formats import capitalize_words, merge_maps, reverse_email, sorted_keys, strip_chars, two_decimals
    df = spark.createDataFrame([("  hello   big\tworld ", "a@b.com", 2.125, {"a": 1, "b": 2}, {"b": 3, "c": 4})],
                               "s string, e string, x double, l map<string,int>, r map<string,int>")
    r = df.select(capitalize_words("s").alias("c"), reverse_email("e").alias("e"), two_decimals("x").alias("x"),
                  merge_maps("l", "r").alias("m"), sorted_keys(merge_maps("l", "r")).alias("k"),
                  strip_chars("s").alias("t")).first()
    assert (r.c, r.e, r.x, r.m, list(r.k), r.t) == ("Hello Big World", "com_b_a", "2.13", {"a": 1, "b": 3, "c": 4},
                                                    ["a", "b", "c"], "hello   big\tworld")
