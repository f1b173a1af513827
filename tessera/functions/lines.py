"""Delimited text lines: naive and quote-aware splitting, entity records and person checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import col_, full_match, lenient_date, strict_date


def split_lines(df: DataFrame, names: list[str], line: str = "value") -> DataFrame:
    """Delete quotes and line ends, split on every comma; values stay text.

    Extra fields are ignored and missing ones are NULL.
    """
    fields = F.split(F.regexp_replace(F.col(line), r"[\"\r\n]", ""), ",", -1)
    return df.select(*[F.get(fields, i).alias(n) for i, n in enumerate(names)])


def parse_csv_lines(df: DataFrame, schema: str, year_field: int | None = None, line: str = "value") -> DataFrame:
    """Quote-aware parse into ``schema``; with ``year_field`` every DATE column becomes
    1 January of the year held in that (zero-based) field."""
    from pyspark.sql.types import DateType, StructType
    if year_field is None:
        return df.select(F.from_csv(F.col(line), schema, {"escape": '"'}).alias("r")).select("r.*")
    st = StructType.fromDDL(schema)
    as_text = ", ".join(f"`{f.name}` {'string' if isinstance(f.dataType, DateType) else f.dataType.simpleString()}"
                        for f in st.fields)
    parsed = df.select(F.from_csv(F.col(line), as_text, {"escape": '"'}).alias("r")).select("r.*")
    parsed = parsed.withColumn("_year", F.col(st.fields[year_field].name).try_cast("int"))
    for f in st.fields:
        if isinstance(f.dataType, DateType):
            parsed = parsed.withColumn(f.name, F.make_date(F.col("_year"), F.lit(1), F.lit(1)))
    return parsed.drop("_year")


def to_entities(df: DataFrame, line: str = "value") -> DataFrame:
    """Keyed office-holder records from ``id,name,startYear,endYear,party,homeState,dateOfBirth``.

    First and last name are name tokens 0 and 1, so a middle name becomes the last name.
    """
    f = F.split(F.col(line), ",", -1)
    name = F.split(F.trim(F.get(f, 1)), r"\s+")
    return df.select(F.get(f, 0).alias("id"), F.get(name, 0).alias("first_name"), F.get(name, 1).alias("last_name"),
                     F.get(f, 2).try_cast("int").alias("start_year"), F.get(f, 3).try_cast("int").alias("end_year"),
                     F.get(f, 4).alias("party"), F.get(f, 5).alias("home_state"),
                     lenient_date(F.get(f, 6)).alias("date_of_birth"))


def _int32(c: Column) -> Column:
    return full_match(c, r"[+-]?[0-9]+") & c.try_cast("int").isNotNull()


def person_fields(line: Column | str) -> Column:
    """The fields of an ``id,name,age`` line; empty ones at the end do not count."""
    return F.split(F.regexp_replace(col_(line), r",+\z", ""), ",", -1)


def person_faults(line: Column | str) -> Column:
    """Everything wrong with an ``id,name,age`` line, an empty array if it is valid.

    A line of another width is its own only fault.  Otherwise the first wrong type (id and
    age are 32-bit integers, a name is not empty) and a name of other characters than
    letters and spaces are reported.
    """
    line = F.coalesce(col_(line), F.lit(""))
    fields = person_fields(line)
    key, name, age = (F.get(fields, i) for i in range(3))
    wrong_type = (F.when(~_int32(key), F.concat(F.lit("Invalid data type for id: "), key))
                  .when(name == "", "Invalid data type for name: ")
                  .when(~_int32(age), F.concat(F.lit("Invalid data type for age: "), age)))
    wrong_name = F.when(~full_match(name, "[a-zA-Z ]+"), F.concat(F.lit("Invalid name format: "), name))
    return F.when(F.size(fields) != 3, F.array(line)).otherwise(F.array_compact(F.array(wrong_type, wrong_name)))


def mean_between(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Mean ``value`` per ``name`` of text ``rows(date, name, value)`` strictly between two dates.

    Rows need a real ``yyyy-MM-dd`` date, a name that is not empty and a finite number.
    """
    number = F.when(full_match(F.trim("value"), r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"),
                    F.trim("value").try_cast("double"))
    day = strict_date("date")
    return rows.where((day > F.lit(start).cast("date")) & (day < F.lit(end).cast("date")) & (F.col("name") != "")
                      & number.isNotNull()).groupBy("name").agg(F.avg(number).alias("average_value"))
