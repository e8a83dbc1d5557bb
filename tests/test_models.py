"""Model jobs: exact least squares, and held-out quality of the learned models."""

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import SF
from firmlens.plans import models
from firmlens.schema import SCORED_COLUMNS


def reviews(spark):
    return spark.read.parquet(f"{SF}/review_store.parquet")


def test_least_squares_matches_numpy(spark):
    df = reviews(spark)
    got = {r.term: (r.coefficient, r.rows_used) for r in models.fit_category_multipliers(df).collect()}
    cols = ["overall_rating", *SCORED_COLUMNS]
    rows = [r for r in df.select(*cols).collect()
            if all(v is not None and not math.isnan(v) for v in r)]
    x = np.array([[1.0, *r[1:]] for r in rows])
    y = np.array([r[0] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    terms = ["intercept", *SCORED_COLUMNS]
    for t, b in zip(terms, beta):
        assert abs(got[t][0] - b) < 1e-8
        assert got[t][1] == len(rows)


def test_rank_deficient_design_gives_no_rows(spark):
    # Invented rows where two ratings are always equal.
    rows = [(float(i % 5 + 1), float(i % 4 + 1), float(i % 4 + 1), float(i % 3 + 1), 2.0, 3.0)
            for i in range(50)]
    df = spark.createDataFrame(rows, "overall_rating double, work_life_balance double, "
                               "culture_values double, career_opp double, comp_benefits double, "
                               "senior_mgmt double")
    assert models.fit_category_multipliers(df).count() == 0


def test_recommend_classifier_beats_majority_on_held_out_rows(spark):
    out = models.predict_recommend(reviews(spark))
    held = out.filter(~F.col("in_training") & F.col("recommend").isNotNull())
    n = held.count()
    acc = held.filter(F.col("recommend") == F.col("predicted_recommend")).count() / n
    majority = held.groupBy("recommend").count().agg(F.max("count")).first()[0] / n
    assert out.count() == reviews(spark).count()
    # Not worse than always answering the most common code, up to two standard errors.
    assert acc >= majority - 2 * math.sqrt(majority * (1 - majority) / n)


def test_rating_from_text_predicts_unrated_rows(spark):
    df = reviews(spark)
    out = models.rating_from_text(df)
    unrated = df.filter(F.col("overall_rating").isNull() | F.isnan("overall_rating")).count()
    assert out.count() == unrated
    assert out.filter("predicted_stars < 1 OR predicted_stars > 5").count() == 0


def test_profile_clusters(spark):
    df = reviews(spark)
    out = models.firm_profile_clusters(df, k=3)
    assert out.select("cluster").distinct().count() <= 3
    # One row per firm, however few reviews it has.
    assert out.count() == df.select("firm").distinct().count()
    unrated = df.withColumn("diversity_inclusion", F.lit(None).cast("double"))
    assert models.firm_profile_clusters(unrated, k=3).count() == out.count()


def planted_reviews(spark):
    # Made-up reviews whose words give away the recommend code and the rating.
    words = {"v": ("great friendly team", 5.0), "x": ("awful hostile chaos", 1.0), "o": ("fine usual office", 3.0)}
    rows = []
    for i in range(600):
        code = "vxo"[i % 3]
        text, stars = words[code]
        rows.append((f"F{i % 7}", f"2020-01-{i % 28 + 1:02d}", f"job {i}", code, stars, text, f"note {i}"))
    made = spark.createDataFrame(
        rows, "firm string, date_review string, job_title string, recommend string, "
        "overall_rating double, pros string, headline string")
    have = set(made.columns)
    return made.select(*[
        F.col(f.name) if f.name in have else F.lit(None if f.name == "cons" else 3.0).cast(f.dataType).alias(f.name)
        for f in reviews(spark).schema.fields])


def test_models_learn_a_planted_signal(spark):
    df = planted_reviews(spark)
    out = models.predict_recommend(df.drop("overall_rating").withColumn("overall_rating", F.lit(3.0)))
    held = out.filter(~F.col("in_training"))
    n = held.count()
    assert n > 60 and held.filter("recommend = predicted_recommend").count() >= 0.9 * n
    hidden = F.when(F.col("job_title").rlike("[05]$"), F.lit(None)).otherwise(F.col("overall_rating"))
    guessed = models.rating_from_text(df.withColumn("overall_rating", hidden))
    truth = F.when(F.col("pros").startswith("great"), 5.0).when(F.col("pros").startswith("awful"), 1.0).otherwise(3.0)
    # Always answering the mean would be off by 1.6 stars.
    assert guessed.agg(F.sqrt(F.avg((F.col("predicted_rating") - truth) ** 2))).first()[0] < 0.5


def test_rating_model_on_held_out_rows(spark):
    rated = reviews(spark).filter(F.col("overall_rating").isNotNull() & ~F.isnan("overall_rating"))
    train, test = rated.randomSplit([0.8, 0.2], seed=3)
    pred = models.fit_rating_model(train).transform(test)
    mean = train.agg(F.avg("overall_rating")).first()[0]
    r = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("overall_rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("overall_rating")) ** 2)).alias("mean"),
    ).first()
    # The tables' text says little about the rating; the model must at least not hurt.
    assert r.model <= 1.01 * r.mean
