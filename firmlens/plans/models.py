"""Learned alternatives to the keyword weights, trained on Spark.

* ordinary least squares of the overall rating on the five category ratings,
  from one distributed pass of sufficient statistics (X'X and X'y);
* a text-and-ratings classifier of the recommend code (Spark ML);
* a text regression of the overall rating (Spark ML);
* k-means clusters of firm rating profiles (Spark ML).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Imputer,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.ratings import present, present_value
from firmlens.plans.profiles import firm_rating_profile
from firmlens.schema import SCORED_COLUMNS
from firmlens.session import cut_lineage
from firmlens.sources.tables import review_store

TEXT_FEATURES = 1 << 14
SEED = 7


# Least squares --------------------------------------------------------------


def fit_category_multipliers(reviews: DataFrame, target: str = "overall_rating") -> DataFrame:
    """OLS of ``target`` on an intercept and the five scored ratings.

    One aggregation computes the 6 x 6 matrix X'X, X'y and the row count; the
    6-unknown system is solved on the driver. A rank-deficient design gives
    no rows.
    """
    terms = ["intercept", *SCORED_COLUMNS]
    xs = [F.lit(1.0)] + [F.col(c) for c in SCORED_COLUMNS]
    rows = reviews.filter(present(target))
    for c in SCORED_COLUMNS:
        rows = rows.filter(present(c))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(xs)):
        aggs.append(F.sum(xs[i] * F.col(target)).alias(f"xy{i}"))
        for j in range(i, len(xs)):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}"))
    stats = rows.agg(*aggs).first()
    spark = reviews.sparkSession
    schema = "term string, coefficient double, rows_used bigint"
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([], schema)
    p = len(xs)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = stats[f"xy{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = stats[f"xx{i}_{j}"]
    if np.linalg.matrix_rank(xtx) < p:
        return spark.createDataFrame([], schema)
    beta = np.linalg.solve(xtx, xty)
    return spark.createDataFrame([(t, float(b), n) for t, b in zip(terms, beta)], schema)


# Text features ----------------------------------------------------------------


def _text_stages() -> list:
    return [
        RegexTokenizer(
            inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}]+", toLowercase=True
        ),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="_tf", outputCol="_text_features"),
    ]


def _with_text(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(
        "_text", F.concat_ws(" ", F.col("headline"), F.col("pros"), F.col("cons"))
    )


def predict_recommend(reviews: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Classify the recommend code from the seven ratings and the review text; score every review.

    Training uses reviews with a recommend code, minus a held-out share
    (``in_training`` is false for those, and for reviews without a code).
    """
    ratings = ["overall_rating", *SCORED_COLUMNS, "diversity_inclusion"]
    # Drawn by content, so that copies of a review fall on the same side.
    content = F.xxhash64(F.lit(SEED), *[F.col(c) for c in reviews.columns])
    draw = F.pmod(content, F.lit(1_000_000)) >= test_fraction * 1_000_000
    base = _with_text(reviews).select(
        "*",
        *[present_value(c).alias(f"_r_{c}") for c in ratings],
        draw.alias("_train_draw"),
    )
    imputer = Imputer(
        inputCols=[f"_r_{c}" for c in ratings], outputCols=[f"_i_{c}" for c in ratings]
    )
    assembler = VectorAssembler(
        inputCols=[f"_i_{c}" for c in ratings] + ["_text_features"], outputCol="_features"
    )
    in_training = F.col("recommend").isNotNull() & F.col("_train_draw")
    train = base.filter(in_training)
    features = Pipeline(stages=[imputer, *_text_stages(), assembler]).fit(train)
    featurized = features.transform(base)
    indexer = StringIndexer(inputCol="recommend", outputCol="_label").fit(train)
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", maxIter=30, regParam=0.1, family="multinomial"
    )
    lr_model = lr.fit(indexer.transform(featurized.filter(in_training)))
    to_code = IndexToString(
        inputCol="prediction", outputCol="predicted_recommend", labels=indexer.labels
    )
    out = to_code.transform(lr_model.transform(featurized))
    return out.select(
        "firm",
        "date_review",
        "job_title",
        "recommend",
        "predicted_recommend",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        in_training.alias("in_training"),
    )


def fit_rating_model(rated: DataFrame):
    """Ridge regression of the overall rating on the review text, fitted on rated rows.

    The returned pipeline model applies to plain review rows.
    """
    text = SQLTransformer(
        statement="SELECT *, concat_ws(' ', headline, pros, cons) AS _text FROM __THIS__"
    )
    lin = LinearRegression(
        featuresCol="_text_features", labelCol="overall_rating", maxIter=50, regParam=0.1
    )
    return Pipeline(stages=[text, *_text_stages(), lin]).fit(rated)


def rating_from_text(reviews: DataFrame) -> DataFrame:
    """Regress the overall rating on headline, pros and cons text; predict unrated reviews.

    Returns the reviews without a usable overall rating with their predicted
    rating (the raw prediction, and one clipped to the 1-5 star range).
    """
    model = fit_rating_model(reviews.filter(present("overall_rating")))
    unrated = reviews.filter(~present("overall_rating"))
    return model.transform(unrated).select(
        "firm",
        "date_review",
        "headline",
        "pros",
        "cons",
        F.col("prediction").alias("predicted_rating"),
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias(
            "predicted_stars"
        ),
    )


def firm_profile_clusters(reviews: DataFrame, k: int = 4) -> DataFrame:
    """K-means clusters of all firms by their mean rating per category.

    Firms weigh by their reviews when the centres are fitted, so the noisy
    means of small firms do not shape them; then every firm is assigned.
    Missing category means are imputed with the mean over firms, and a category
    that no review rates is left out.
    """
    cats = ["overall_rating", *SCORED_COLUMNS, "diversity_inclusion"]
    # The count, the fit and the result all read the profile.
    profiles = cut_lineage(firm_rating_profile(reviews))
    columns = ["firm", "reviews", "cluster", *[f"avg_{c}" for c in cats]]
    rated = profiles.agg(F.count(F.lit(1)), *[F.count(f"avg_{c}") for c in cats]).first()
    firms, used = rated[0], [c for c, n in zip(cats, rated[1:]) if n]
    if firms < 2 or not used:
        # Nothing to separate: all firms form cluster 0.
        return profiles.select(
            "firm", "reviews", F.lit(0).cast(T.IntegerType()).alias("cluster"),
            *[f"avg_{c}" for c in cats],
        )
    imputer = Imputer(inputCols=[f"avg_{c}" for c in used], outputCols=[f"_i_{c}" for c in used])
    assembler = VectorAssembler(inputCols=[f"_i_{c}" for c in used], outputCol="_features")
    clusters = max(2, min(k, firms))
    km = KMeans(
        featuresCol="_features", predictionCol="cluster", k=clusters, seed=SEED, weightCol="reviews"
    )
    model = Pipeline(stages=[imputer, assembler, km]).fit(profiles)
    return model.transform(profiles).select(
        *[F.col(c).cast(T.IntegerType()) if c == "cluster" else F.col(c) for c in columns]
    )


def run_fit_category_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of the overall rating on the five category ratings.

    Reads the review table of ``data_dir``.
    """
    return fit_category_multipliers(review_store(spark, data_dir))


def run_predict_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend-code classifier trained and applied to every review.

    Reads the review table of ``data_dir``.
    """
    return predict_recommend(review_store(spark, data_dir))


def run_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating predicted from review text for reviews without one.

    Reads the review table of ``data_dir``.
    """
    return rating_from_text(review_store(spark, data_dir))


def run_firm_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of firms by their rating profiles.

    Reads the review table of ``data_dir``.
    """
    return firm_profile_clusters(review_store(spark, data_dir))
