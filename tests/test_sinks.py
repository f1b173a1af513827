"""Sinks and readers on tables the tests build."""

import pytest
from pyspark.sql import functions as F

from tessera.sources.readers import list_files, read_csv, read_lines
from tessera.sources.sinks import copy_tables, route_by_column, write_csv, write_table


def test_write_if_empty_accepts_an_empty_table_only(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "id int")
    write_table(df.limit(0), target, "truncate")
    write_table(df, target, "if_empty")
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(ValueError):
        write_table(df, target, "if_empty")
    write_table(df, target, "append")
    assert spark.read.parquet(target).count() == 2
    write_table(df, target, "truncate")
    assert spark.read.parquet(target).count() == 1


def test_copy_manifest_twice_gives_the_same_tables(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([(1, "a"), (2, None)], "id int, v string").write.parquet(str(src / "a.parquet"))
    spark.createDataFrame([(3.5,)], "x double").write.parquet(str(src / "b.parquet"))
    manifest = [("a", "copy_a"), ("b", "copy_b")]
    first = copy_tables(spark, manifest, str(src), str(tmp_path / "dst"), str(tmp_path / "stage"))
    second = copy_tables(spark, manifest, str(src), str(tmp_path / "dst"), str(tmp_path / "stage"))
    assert sorted(first.collect()) == sorted(second.collect()) == [("a", "copy_a", 2), ("b", "copy_b", 1)]
    copied = spark.read.parquet(str(tmp_path / "dst" / "copy_a"))
    assert copied.schema == spark.read.parquet(str(src / "a.parquet")).schema


def test_route_by_column_writes_one_folder_per_value(spark, tmp_path):
    df = spark.createDataFrame([(1, "2xx"), (2, "4xx"), (3, "2xx")], "id int, destination string")
    route_by_column(df, "destination", str(tmp_path / "r"))
    assert sorted(p.name for p in (tmp_path / "r").iterdir() if p.is_dir()) == ["destination=2xx", "destination=4xx"]
    assert spark.read.parquet(str(tmp_path / "r" / "destination=2xx")).count() == 2


def test_csv_round_trip_keeps_padding_and_lines(spark, tmp_path):
    df = spark.createDataFrame([(" a ", 1), ("b", None)], "name string, n int")
    write_csv(df.coalesce(1), str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), "name string, n int")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    lines = read_lines(spark, str(tmp_path / "c"), with_file=True)
    assert lines.count() == 3 and lines.where(F.col("source_path").isNull()).count() == 0
    assert list_files(spark, str(tmp_path / "c"), "*.csv").count() == 1
