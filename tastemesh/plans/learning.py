"""Jobs that train, evaluate and save models on the rating history, and generate recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.models import clusters, components, holdout, new_movies, offsets
from tastemesh.models.daily_factors import DailyFactors
from tastemesh.models.factors import FactorModel, FactorSettings
from tastemesh.models.training import Trainer
from tastemesh.operators.history import distinct_users, highest_ratings
from tastemesh.operators.popularity import popular_catalog
from tastemesh.plans.inputs import history_cells
from tastemesh.sources.outputs import Output
from tastemesh.sources.schemas import create_small_df
from tastemesh.sources.scratch import materialize_and_measure, releases_scratch
from tastemesh.sources.tables import read_table, read_tables

# Minimum number of movies a user must have rated for their latest rating to be held out.
_HOLDOUT_FROM = 5


def rating_biases(
    spark: SparkSession, source: str, penalty: float = 5.0, tolerance: float = 0.0004
) -> DataFrame:
    """Fit regularized user and movie rating biases, each adjusted for the other."""
    return offsets.fit_bias_baseline(history_cells(spark, source), penalty, tolerance)


@releases_scratch
def rating_matrix_components(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_components: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute low-dimensional user and movie coordinates using truncated SVD.

    Publishes ``user_coordinates`` and ``movie_coordinates``, and returns the singular values.
    """
    svd = components.compute_truncated_svd(
        history_cells(spark, source), num_components, tolerance
    )
    with Output(spark, output).publish() as version:
        version.write("user_coordinates", svd.users)
        version.write("movie_coordinates", svd.movies)
        return version.write("components", svd.values)


@releases_scratch
def factor_rating_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_factors: int = defaults.NUM_FACTORS,
) -> DataFrame:
    """Backtest a factor model on the last movie that each user rated.

    Publishes the model, its ``predictions`` and its ``errors`` against a training-mean baseline.
    A prediction is flagged as ``cold`` if its movie is absent from the training set.
    """
    training, held_out = holdout.split_latest(
        read_table(spark, source, "ratings"), _HOLDOUT_FROM
    )
    with Output(spark, output).publish() as version:
        model = Trainer(training, FactorSettings(num_factors)).train().save(version)
        known_movies = model.movies.select("movie_id", F.lit(False).alias("cold"))
        test_pairs = held_out.join(known_movies, "movie_id", "left").fillna(
            {"cold": True}
        )
        predictions = model.predict(
            test_pairs.select("user_id", "movie_id", "rating", "cold")
        )
        predictions = version.write("predictions", predictions)
        version.write("errors", holdout.error_summary(predictions, model.mean))
    return predictions


@releases_scratch
def factor_model_selection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sizes: tuple[int, ...] = (5, 10, 20),
) -> DataFrame:
    """Select the number of factors with the lowest RMSE on each user's held-out latest rating.

    Publishes each model's ``predictions_<size>``, the ``comparison`` and the best model.
    """
    training, held_out = holdout.split_latest(
        read_table(spark, source, "ratings"), _HOLDOUT_FROM
    )
    trainer = Trainer(training, FactorSettings())
    models, errors = {}, {}
    with Output(spark, output).publish() as version:
        for size in sorted(set(sizes)):
            models[size] = trainer.train(size)
            predictions = version.write(
                f"predictions_{size}", models[size].predict(held_out)
            )
            errors[size] = holdout.error_summary(predictions, models[size].mean).first()
        best_size = min(errors, key=lambda size: errors[size].rmse or 0)
        models[best_size].save(version)

        num_train = trainer.cells.count()
        comparison = create_small_df(
            spark,
            [
                (size, num_train, *metrics, size == best_size)
                for size, metrics in errors.items()
            ],
            "num_factors int, num_train bigint, num_test bigint, baseline_rmse double, rmse double,"
            " chosen boolean",
        )
        return version.write("comparison", comparison)


@releases_scratch
def factor_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_factors: int = defaults.NUM_FACTORS,
    min_raters: int = defaults.MIN_RATINGS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Train a factor model and recommend popular, unseen movies to every user.

    Publishes the ``recommendations`` together with the model that scored them.
    """
    movies, ratings = read_tables(spark, source, "movies", "ratings")
    trainer = Trainer(
        highest_ratings(ratings, packed=True), FactorSettings(num_factors)
    )
    candidates = popular_catalog(trainer.cells, movies, min_raters)
    with Output(spark, output).publish() as version:
        model = trainer.train().save(version)
        recommendations = model.recommend(candidates, trainer.users, list_length)
        return version.write("recommendations", recommendations)


@releases_scratch
def factor_visitor_fold_in(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_factors: int = defaults.NUM_FACTORS,
    min_raters: int = defaults.MIN_RATINGS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    retrain: bool = False,
) -> DataFrame:
    """Fold visitors into a saved factor model and generate their recommendations.

    The first run, or one with ``retrain``, saves the model and its ``candidates``. Other runs do
    not read the history. Visitors who rated no known movie fall back to the top movies overall.
    """
    visitors = read_table(spark, source, "visitors")
    store = Output(spark, output)
    if retrain or not store.versions:
        movies, ratings = read_tables(spark, source, "movies", "ratings")
        trainer = Trainer(
            highest_ratings(ratings, packed=True), FactorSettings(num_factors)
        )
        candidates = popular_catalog(trainer.cells, movies, min_raters)
        with store.publish() as version:
            trainer.train().save(version)
            version.write("candidates", candidates.select("movie_id"))
    visitor_ratings = highest_ratings(visitors)
    all_visitors = distinct_users(visitors).join(visitor_ratings, "user_id", "left")
    model = FactorModel.load(store).fold_in(all_visitors)
    recommendations = model.recommend(
        store.current("candidates"), visitor_ratings, list_length
    )
    return store.replace("recommendations", recommendations)


@releases_scratch
def implicit_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_factors: int = defaults.NUM_FACTORS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Predict each user's next movie from implicit feedback, ignoring rating values.

    Each user's latest movie is held out. Publishes the model, the ``recommendations``, and the
    ``hit_rates`` of the model and of a popularity baseline (the most rated movies).
    """
    training, held_out = holdout.split_latest(
        read_table(spark, source, "ratings"), _HOLDOUT_FROM
    )
    with Output(spark, output).publish() as version:
        trainer = Trainer(training, FactorSettings(num_factors, implicit=True))
        model = trainer.train().save(version)
        recommendations = holdout.label_holdout_hits(
            model, trainer.users, held_out, list_length
        )
        recommendations = version.write("recommendations", recommendations)
        version.write(
            "hit_rates",
            holdout.hit_rates(recommendations, trainer.users, held_out, list_length),
        )
    return recommendations


@releases_scratch
def factor_similar_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_factors: int = defaults.NUM_FACTORS,
    neighbours: int = defaults.NUM_NEIGHBOURS,
) -> DataFrame:
    """Find similar catalog movies by their latent factors, even for rarely rated movies.

    The factors describe a movie's audience, so two movies can be similar without a common rater.
    Publishes the model and ``similar_movies``, with cosine similarity and the other movie's title.
    """
    movies, ratings = read_tables(spark, source, "movies", "ratings")
    vectors = highest_ratings(ratings, packed=True)
    titles = movies.select(
        F.col("movie_id").alias("other_id"), F.col("title").alias("other_title")
    )
    with Output(spark, output).publish() as version:
        model = (
            Trainer(vectors, FactorSettings(num_factors, implicit=True))
            .train()
            .save(version)
        )
        similar = model.similar_movies(movies, neighbours)
        with_titles = similar.join(titles, "other_id").select(
            *similar.columns, "other_title"
        )
        return version.write("similar_movies", with_titles)


@releases_scratch
def factor_model_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_factors: int = defaults.NUM_FACTORS,
    before: date | None = None,
) -> DataFrame:
    """Incrementally update a factor model from the feed, with one loadable version per day.

    The first run trains on the history. Every run then adds a version for each unpublished feed
    day, with ``before`` as an optional exclusive cutoff. Late messages for a published day go
    into the next version. An interrupted run resumes after its last commit. Returns one row per
    day with the previous version's prediction error.
    """
    feed = read_table(spark, source, "rating_feed")
    store = Output(spark, output)
    daily_factors = DailyFactors(store)
    if not store.versions:
        daily_factors.start(
            read_table(spark, source, "ratings"), FactorSettings(num_factors)
        )
    daily_factors.catch_up(feed, before or date.max)
    return daily_factors.report()


@releases_scratch
def user_taste_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_clusters: int = 8,
    iterations: int = 20,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Cluster users by their genre profiles.

    Publishes ``user_clusters``, and each cluster's size and mean profile as ``centres``.
    """
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    clustering = clusters.cluster_users_by_genre(
        highest_ratings(ratings), movies, num_clusters, iterations, seed
    )
    with Output(spark, output).publish() as version:
        version.write("centres", clustering.centres)
        return version.write("user_clusters", clustering.users)


@releases_scratch
def new_movie_rating_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_raters: int = 10,
    test_every: int = 5,
    penalty: float = 0.02,
) -> DataFrame:
    """Predict the mean rating of cold-start movies from genres, external score and year.

    Among movies with at least ``min_raters`` raters, ids divisible by ``test_every`` form the test
    set and the rest the training set. Publishes the ``model``, ``predictions`` and test ``errors``.
    """
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    is_train = F.col("split") == "train"
    labelled, train_metrics = materialize_and_measure(
        new_movies.build_labelled_catalog(
            highest_ratings(ratings), movies, min_raters, test_every
        ),
        mean=F.avg(F.when(is_train, F.col("avg_rating"))),
    )
    with Output(spark, output).publish() as version:
        model = None
        if train_metrics["mean"] is not None:
            model = new_movies.fit_rating_model(labelled.where(is_train), penalty)
            version.write_model("model", model)
        predictions = new_movies.predict_mean_ratings(model, labelled).select(
            "movie_id", "split", "num_raters", "avg_rating", "predicted"
        )
        predictions = version.write("predictions", predictions)
        test_predictions = predictions.where(F.col("split") == "test")
        version.write(
            "errors",
            holdout.error_summary(
                test_predictions, train_metrics["mean"], "avg_rating"
            ),
        )
    return predictions
