"""Small DataFrame operators and the path-based readers. All rows are made up for the test."""

import os

from pyspark.sql import functions as F

from conftest import SF, assert_same_rows
from firmlens.operators.aggregates import filter_complete, group_mean, having_min_count
from firmlens.operators.cleaning import (
    coerce_numeric,
    drop_columns,
    fill_missing,
    replace_column,
    union_datasets,
)
from firmlens.operators.lines import project_positions
from firmlens.operators.ranking import keep_top_groups
from firmlens.plans import leaderboards
from firmlens.functions.scoring import weighted_score
from firmlens.session import work_dir
from firmlens.sources import csv as csv_source


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_skip_bad_reader(spark):
    folder = work_dir(spark, "skip-bad-test")
    write_text(folder, "a.csv", 'k,a,b\n1,"x,y",z\n2,x\n3,x,y,z\n4,x,y,\n')
    got = sorted(tuple(r) for r in csv_source.scan_csv_skip_bad(spark, folder).collect())
    assert got == [("1", "x,y", "z"), ("2", "x", None)]


def test_header_reader_keeps_quotes_and_breaks(spark):
    folder = work_dir(spark, "header-test")
    write_text(folder, "a.csv", 'k,v\n1,"line\nbreak, ""q"""\n2, spaced \n')
    got = sorted(tuple(r) for r in csv_source.scan_csv_header(spark, folder).collect())
    assert got == [("1", 'line\nbreak, "q"'), ("2", " spaced ")]


def test_delimited_text_reader(spark):
    folder = work_dir(spark, "text-test")
    write_text(folder, "a.csv", 'a,"b,c"\r\n\r\n')
    got = [r.fields for r in csv_source.scan_delimited_text(spark, folder).collect()]
    assert got == [["a", '"b', 'c"'], [""]]


def test_replace_and_fill(spark):
    df = spark.createDataFrame([("old", "new", ""), ("old", None, " ")], "firm string, company string, location string")
    assert [r.firm for r in replace_column(df).collect()] == ["new", None]
    assert [r.firm for r in replace_column(df.drop("company")).collect()] == [None, None]
    assert [r.location for r in fill_missing(df, default="NULL").collect()] == ["NULL", " "]
    assert [r.location for r in fill_missing(df.drop("location"), default="x").collect()] == ["x", "x"]


def test_drop_and_coerce(spark):
    df = spark.createDataFrame([(1, "a", " 4 ", "x")], "index long, advice string, r string, Index string")
    assert drop_columns(df).columns == ["r", "Index"]
    assert coerce_numeric(df, ["r"]).first().r == 4.0


def test_union_keeps_duplicates(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert union_datasets(df, df, df).count() == 3


def test_filter_complete_and_threshold(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), "y"), (None, "z"), (2.0, None)], "a double, b string")
    assert filter_complete(df, ["a", "b"]).count() == 1
    counts = group_mean(df, "b", "a")
    assert having_min_count(counts, 1).count() == 4 and having_min_count(counts, 2).count() == 0


def test_project_positions(spark):
    df = spark.createDataFrame([(["a", "b"],)], "f array<string>")
    got = df.select(*project_positions(F.col("f"), {"x": 0, "y": 5})).first()
    assert (got.x, got.y) == ("a", None)


def test_top_groups_semi_join_equals_single_aggregate(spark):
    reviews = spark.read.parquet(f"{SF}/review_store.parquet")
    joined = keep_top_groups(reviews, "firm", 10).groupBy("firm").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(weighted_score()).alias("weighted_overall_rating"),
    )
    assert_same_rows(
        leaderboards.most_reviewed_weighted(reviews).toPandas().sort_values("firm").reset_index(drop=True),
        joined.toPandas().sort_values("firm").reset_index(drop=True),
    )


def test_typed_csv_to_parquet(spark):
    from firmlens.schema import LEGACY_SCHEMA, REVIEW_SCHEMA

    folder = work_dir(spark, "typed-csv-test")
    line = 'Acme,2020-01-01,Dev,Current,NULL,4.0,3.0,NULL,2.0,5.0,x,1.0,v,o,x,"say ""hi""",good pay,slow\n'
    write_text(folder, "part.csv", line + "Short,2020-01-02\n")
    out = csv_source.csv_to_parquet(spark, folder, f"{folder}-parquet", REVIEW_SCHEMA)
    rows = sorted(out.collect(), key=lambda r: r.firm)
    assert rows[0].location is None and rows[0].overall_rating == 4.0
    assert rows[0].culture_values is None and rows[0].diversity_inclusion == 2.0
    assert rows[0].comp_benefits is None and rows[0].senior_mgmt == 1.0
    assert rows[0].headline == 'say "hi"' and rows[1].cons is None
    legacy = csv_source.scan_csv_typed(spark, folder, LEGACY_SCHEMA).filter("firm = 'Acme'").first()
    # The 17-column reading shifts: legacy career_opp holds the diversity field.
    assert legacy.career_opp == 2.0 and legacy.comp_benefits == 5.0
    assert legacy.senior_mgmt is None and legacy.recommend == "1.0"


def test_inferred_reader(spark):
    folder = work_dir(spark, "inferred-test")
    write_text(folder, "a.csv", "n,x,s\n1,1.5,a\n2,2,b\n")
    df = csv_source.scan_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"n": "int", "x": "double", "s": "string"}


def test_global_position_matches_sorted_order(spark):
    from firmlens.operators.ranking import global_position, leaderboard_order

    # Made-up scores with many ties and a null key, spread over 13 partitions.
    rows = [(f"k{i % 50}" if i % 17 else None, float(i % 7)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    got = [(r.k, r.v, r.position) for r in
           global_position(df, leaderboard_order("v", "k"), "position").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(p for _, _, p in got) == list(range(1, len(rows) + 1))
    by_position = [(k, v) for k, v, _ in sorted(got, key=lambda x: x[2])]
    assert by_position == expected


def test_column_type_inference(spark):
    from firmlens.plans.csv_files import infer_column_types

    df = spark.createDataFrame(
        [("1", " 2.5", "x", None), ("-3", "4", "5", None)], "a string, b string, c string, d string")
    out = infer_column_types(df, ["a", "b", "c", "d"])
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "bigint"}
    assert [r.b for r in out.collect()] == [2.5, 4.0]


def test_csv_files_load_into_a_typed_table_by_position(spark):
    from pyspark.sql import types as T

    from firmlens.plans.csv_files import load_csv_table

    folder = work_dir(spark, "users-csv")
    # Made-up people; the header names differ from the table's on purpose.
    write_text(folder, "users.csv", "uid,fn,ln,mail,years,town\n"
               "1,Ann,O'Neil,ann@x.example,34,Lund\n2,Bo,Li,,forty,\n")
    schema = T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("age", T.IntegerType()), T.StructField("city", T.StringType()),
    ])
    table = "users_" + folder.rsplit("/", 1)[-1][:8]
    load_csv_table(spark, folder, table, schema, location=f"{folder}-table")
    got = load_csv_table(spark, folder, table, schema, location=f"{folder}-table")
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [(1, "Ann", "O'Neil", "ann@x.example", 34, "Lund")] * 2 + [
        (2, "Bo", "Li", None, None, None)] * 2
    assert spark.sql(f"SELECT count(*) FROM {table} WHERE age > 30").first()[0] == 2
