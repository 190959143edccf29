"""Cold-start prediction of a movie's mean rating from catalog metadata alone."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import HIGHEST_RATING, LOWEST_RATING, clip_to_scale
from tastemesh.functions.text import distinct_genres, extract_release_year

# Genres are hashed into this many features, so the model's size does not depend on the catalog.
_GENRE_FEATURES = 512

_NUMERIC_FEATURES = ("score", "score_missing", "year", "year_missing")


def build_labelled_catalog(
    ratings: DataFrame, movies: DataFrame, min_raters: int, test_modulus: int
) -> DataFrame:
    """Return each movie's features, observed mean rating and ``split`` (new, train or test)."""
    stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("num_raters"), F.avg("rating").alias("avg_rating")
    )
    split = (
        F.when(F.col("num_raters") < min_raters, "new")
        .when(F.col("movie_id") % test_modulus == 0, "test")
        .otherwise("train")
    )
    labelled = (
        catalog_features(movies)
        .join(stats, "movie_id", "left")
        .fillna({"num_raters": 0})
    )
    return labelled.withColumn("split", split)


def catalog_features(movies: DataFrame) -> DataFrame:
    """Extract genres, IMDb score and release year. Missing numbers are imputed as 0 and flagged."""
    score = F.when(F.col("imdb_score").between(0, 10), F.col("imdb_score"))
    return movies.select(
        "movie_id",
        F.coalesce(distinct_genres(), F.array()).alias("genre_names"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        score.isNull().alias("score_missing"),
        F.coalesce(extract_release_year() - 2000, F.lit(0)).alias("year"),
        extract_release_year().isNull().alias("year_missing"),
    )


def fit_rating_model(training: DataFrame, reg_param: float) -> PipelineModel:
    """Fit a ridge regression of ``avg_rating`` on ``catalog_features``."""
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="genre_names",
                outputCol="genre_flags",
                numFeatures=_GENRE_FEATURES,
            ),
            VectorAssembler(
                inputCols=["genre_flags", *_NUMERIC_FEATURES], outputCol="features"
            ),
            LinearRegression(
                labelCol="avg_rating", regParam=reg_param, solver="l-bfgs"
            ),
        ]
    ).fit(training)


def predict_mean_ratings(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add the ``predicted`` mean rating, falling back to the scale's midpoint without a model."""
    if model is None:
        return features.withColumn(
            "predicted", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    predicted = clip_to_scale(F.col("prediction")).alias("predicted")
    return model.transform(features).select(*features.columns, predicted)
