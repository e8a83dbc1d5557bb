"""Relations that must hold between queries."""

from pyspark.sql import functions as F

from conftest import SF, assert_same_rows
from firmlens.functions.names import fold_case_accents, spelling_key
from firmlens.functions.scoring import weighted_score
from firmlens.operators.keywords import keyword_net_scores
from firmlens.operators.lines import classify_lines, parse_scored_lines
from firmlens.plans import keywords, leaderboards, lines, profiles


def reviews(spark):
    return spark.read.parquet(f"{SF}/review_store.parquet")


def test_rank_prefix_equals_top_k(spark):
    df = reviews(spark)
    ranked = leaderboards.firm_weighted_ranking(df, min_count=40)
    top = leaderboards.top_weighted(df, min_count=40)
    assert top.count() == 10
    assert_same_rows(ranked.filter("rank <= 10").drop("rank").toPandas(), top.toPandas())
    positions = sorted(r[0] for r in ranked.select("rank").collect())
    assert positions == list(range(1, len(positions) + 1))


def test_firm_scores_sum_to_totals(spark):
    df = reviews(spark)
    by_firm = keywords.keyword_scores_by_firm(df).groupBy("category").agg(
        F.sum("pros_hits").cast("bigint").alias("pros_hits"),
        F.sum("cons_hits").cast("bigint").alias("cons_hits"),
        F.sum("net_score").cast("bigint").alias("net_score"),
    )
    assert_same_rows(by_firm.toPandas(), keyword_net_scores(df).toPandas())


def test_net_scores_of_union_add_up(spark):
    df = reviews(spark)
    a, b = df.filter(F.col("current").startswith("Current")), df.filter(
        ~F.coalesce(F.col("current").startswith("Current"), F.lit(False)))
    summed = keyword_net_scores(a).unionByName(keyword_net_scores(b)).groupBy("category").agg(
        F.sum("net_score").cast("bigint").alias("net_score"))
    whole = keyword_net_scores(df).select("category", "net_score")
    assert_same_rows(summed.toPandas(), whole.toPandas())


def test_empty_input_gives_six_zero_rows(spark):
    got = keyword_net_scores(reviews(spark).limit(0)).collect()
    assert len(got) == 6 and all(r.net_score == 0 and r.pros_hits == 0 for r in got)


def test_derived_weights_are_l1_normalised(spark):
    w = keywords.run_derive_category_weights(spark, SF).collect()
    assert len(w) == 6
    assert abs(sum(abs(r.weight) for r in w) - 1) < 1e-12
    assert all((r.weight > 0) == (r.net_score > 0) for r in w)


def test_histogram_sums_to_rated_counts(spark):
    df = reviews(spark)
    hist = profiles.firm_rating_histogram(df).groupBy("firm").agg(F.sum("reviews").alias("n"))
    rated = df.filter(F.col("overall_rating").isNotNull() & ~F.isnan("overall_rating")).groupBy(
        "firm").count()
    assert {r.firm: r.n for r in hist.collect()} == {r.firm: r["count"] for r in rated.collect()}


def test_opinion_counts_sum_to_firm_rows(spark):
    df = reviews(spark)
    sums = profiles.firm_opinion_counts(df).groupBy("firm", "question").agg(F.sum("reviews").alias("n"))
    rows = {r.firm: r["count"] for r in df.groupBy("firm").count().collect()}
    assert all(r.n == rows[r.firm] for r in sums.collect())


def test_duplicate_law(spark):
    df = reviews(spark)
    dups = profiles.duplicate_reviews(df).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert dups == df.count() - df.distinct().count()


def test_partial_means_equal_one_pass(spark):
    ls = spark.read.parquet(f"{SF}/export_lines.parquet")
    one_pass = parse_scored_lines(ls).groupBy("firm").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("weighted_score").alias("weighted_rating"))
    assert_same_rows(lines.merged_means(ls).toPandas(), one_pass.toPandas())
    ok = classify_lines(ls).filter("reason = 'ok'").count()
    assert ok == parse_scored_lines(ls).count()
    per_file = lines.line_rejects_by_reason(ls).groupBy("file_name").agg(F.sum("lines").alias("n"))
    assert per_file.join(ls.groupBy("file_name").count(), "file_name").filter("n != count").count() == 0


def test_line_layouts_read_different_positions(spark):
    from firmlens.schema import LINES_SCHEMA

    # Invented line: positions 6-11 hold 1,2,5,3,4,5.
    line = "F,d,j,c,l,4.0,1,2,5,3,4,5,v,o,x,h,p,c"
    ls = spark.createDataFrame([("f/clean-1.csv", 1, line),
                                ("f/clean-1.csv", 2, "F,d,j,c,l,4.0,1,2,NULL,3,4,5")], LINES_SCHEMA)
    canon = {r.line_no: r.weighted_score for r in parse_scored_lines(ls).collect()}
    legacy = {r.line_no: r.weighted_score for r in parse_scored_lines(ls, "legacy").collect()}
    assert abs(canon[1] - 3.058) < 1e-12 and abs(canon[2] - 3.058) < 1e-12
    assert abs(legacy[1] - 3.06812) < 1e-12 and 2 not in legacy


def test_skip_and_drop_header(spark):
    ls = spark.read.parquet(f"{SF}/export_lines.parquet")
    files = ls.select("file_name").distinct().count()
    assert lines.run_skip_first_line(spark, SF).count() == ls.count() - files
    assert lines.run_drop_header_matches(spark, SF).count() <= ls.count() - files


def test_name_variants_match_python(spark):
    df = reviews(spark)
    got = {r.firm: (r.firm_key, r.reviews, r.key_reviews, r.variants)
           for r in profiles.firm_name_variants(df).collect()}
    counts = {}
    for r in df.select("firm").collect():
        if r.firm is not None:
            counts[r.firm] = counts.get(r.firm, 0) + 1
    keys = {f: spelling_key(f) for f in counts}
    for f, n in counts.items():
        k = keys[f]
        same = [g for g in counts if keys[g] == k]
        assert got[f] == (k, n, sum(counts[g] for g in same), len(same))
    assert len(got) == len(counts)


def test_collated_board_matches_python(spark):
    df = reviews(spark)
    got = leaderboards.top_weighted_collated(df, min_count=40).collect()
    rows = df.select("firm", weighted_score().alias("s")).filter("s IS NOT NULL").collect()
    acc = {}
    for r in rows:
        k = fold_case_accents(r.firm)
        n, t = acc.get(k, (0, 0.0))
        acc[k] = (n + 1, t + r.s)
    board = [(k, n, t / n) for k, (n, t) in acc.items() if n >= 40]
    board.sort(key=lambda x: (-x[2], x[0] is None, x[0] or ""))
    assert [(r.firm_key, r.review_count) for r in got] == [(k, n) for k, n, _ in board[:10]]
    assert all(abs(r.weighted_rating - m) < 1e-9 for r, (_, _, m) in zip(got, board))


def test_delimited_split_keeps_empty_fields(spark):
    # Lines made up for the test.
    from firmlens.operators.lines import scan_delimited_lines
    from firmlens.schema import LINES_SCHEMA

    ls = spark.createDataFrame(
        [("f", 1, ""), ("f", 2, 'a,"b,c",\r'), ("f", 3, "x\r\r")], LINES_SCHEMA)
    got = {r.line_no: r.fields for r in scan_delimited_lines(ls).collect()}
    assert got == {1: [""], 2: ["a", '"b', 'c"', ""], 3: ["x\r"]}
