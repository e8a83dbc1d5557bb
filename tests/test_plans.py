"""Physical-plan properties and plan-independent equivalences."""

import contextlib
import io

from pyspark.sql import functions as F

from conftest import SF, assert_same_rows
from firmlens.operators.keywords import keyword_net_scores
from firmlens.plans import leaderboards, lines
from firmlens.schema import CANONICAL_COLUMNS, SCORED_COLUMNS, TEXT_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df, mode="simple"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def reviews(spark):
    return spark.read.parquet(f"{SF}/review_store.parquet")


def test_flagship_plan(spark):
    board = leaderboards.top_weighted(reviews(spark))
    plan = plan_of(board)
    assert plan.count("Exchange") == 1
    assert "TakeOrderedAndProject" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    detail = plan_of(board, "formatted")
    pushed = detail[detail.index("PushedFilters"):].split("\n")[0]
    for c in SCORED_COLUMNS:
        assert f"IsNotNull({c})" in pushed
    read = detail[detail.index("ReadSchema"):].split("\n")[0]
    assert read.split("struct<", 1)[1].count(":") == 6
    assert "pros" not in read and "overall_rating" not in read


def test_keyword_counts_scan_once(spark):
    plan = plan_of(keyword_net_scores(reviews(spark)))
    # One aggregation exchange; a round-robin exchange may precede it when the
    # scan has fewer splits than task slots (the parallelism guard).
    exchanges = plan.count("Exchange") - plan.count("RoundRobinPartitioning")
    assert plan.count("FileScan") == 1 and exchanges == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_results_do_not_depend_on_partitioning(spark):
    df = reviews(spark)
    one = leaderboards.firm_weighted_ranking(df.repartition(1), min_count=40).toPandas()
    many = leaderboards.firm_weighted_ranking(df.repartition(16), min_count=40).toPandas()
    assert_same_rows(one, many)
    a = keyword_net_scores(df.repartition(3)).toPandas()
    assert_same_rows(a, keyword_net_scores(df).toPandas())


def test_table_and_line_leaderboards_agree(spark):
    """The same reviews, written as comma-separated lines, give the same leaderboard."""
    df = reviews(spark)
    # A comma inside the firm would split it; other text only needs its commas replaced.
    rows = df.filter(~F.coalesce(F.col("firm").contains(","), F.lit(False)))

    def field(c):
        value = F.translate(F.col(c), ",", " ") if c in TEXT_COLUMNS else F.col(c).cast("string")
        return F.coalesce(value, F.lit("NULL"))

    as_lines = rows.select(
        F.lit("built/clean-1.csv").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat_ws(",", *[field(c) for c in CANONICAL_COLUMNS]).alias("line"),
    )
    from_table = leaderboards.top_weighted(rows, min_count=40).toPandas()
    from_lines = lines.top_weighted_from_lines(as_lines, min_count=40).toPandas()
    assert len(from_table) == 10
    assert_same_rows(from_lines, from_table)
