"""Neighbourhood-based collaborative filtering recommenders and their offline evaluation.

A visitor's neighbours are the users with the highest positive similarity. A movie's ``score`` is
its mean rating among the neighbours who rated it, and ``support`` is the count of those neighbours.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastemesh import defaults
from tastemesh.operators import (
    backtest,
    baselines,
    evaluation,
    movie_pairs,
    recommend,
    sampling,
    sessions,
)
from tastemesh.operators.approximate import approximate_neighbours
from tastemesh.operators.catalog import DISPLAY_COLUMNS
from tastemesh.operators.history import highest_ratings, filter_established_users
from tastemesh.operators.neighbours import Measure, UserIndex, as_targets
from tastemesh.operators.ordering import number_rows
from tastemesh.operators.popularity import popular_catalog
from tastemesh.plans.inputs import (
    all_visitor_ids,
    history_cells,
    history_index,
    rename_target_to_user,
    visitor_targets,
)
from tastemesh.sources.csv_files import (
    count_lines,
    scan_movies_csv,
    scan_ratings_csv,
    with_csv_headers,
)
from tastemesh.sources.outputs import Output, Version
from tastemesh.sources.scratch import materialize, releases_scratch
from tastemesh.sources.tables import read_table, read_tables

_LISTS = "recommendations"


@releases_scratch
def recommend_cosine(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pool_share: float = defaults.EXACT_POOL_FRACTION,
    seed: int = defaults.SEED,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    min_support: int = 1,
    only_unseen: bool = False,
) -> DataFrame:
    """Recommend movies using cosine similarity over a fixed-size sample of users.

    Publishes the recommendations as CSV files. By default a movie needs a rating from only one
    neighbour, and movies the visitor has already rated are not excluded.
    """
    targets = visitor_targets(spark, source)
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    pool = highest_ratings(sampling.exact_pool(ratings, pool_share, seed))
    recs = recommend.recommend(
        UserIndex(pool, "cosine"),
        targets,
        movies,
        neighbours,
        list_length,
        min_support=min_support,
        only_unseen=only_unseen,
    )
    return _publish_csv(recs, movies, Output(spark, output))


@releases_scratch
def recommend_pearson(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pool_share: float = defaults.BERNOULLI_POOL_FRACTION,
    seed: int = defaults.SEED,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    min_support: int = 1,
    only_unseen: bool = False,
) -> DataFrame:
    """Recommend movies using Pearson correlation over a Bernoulli sample of users.

    Publishes the recommendations as CSV files. By default a movie needs a rating from only one
    neighbour, and movies the visitor has already rated are not excluded.
    """
    targets = visitor_targets(spark, source)
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    pool = highest_ratings(sampling.bernoulli_pool(ratings, pool_share, seed))
    recs = recommend.recommend(
        UserIndex(pool, "pearson"),
        targets,
        movies,
        neighbours,
        list_length,
        min_support=min_support,
        only_unseen=only_unseen,
    )
    return _publish_csv(recs, movies, Output(spark, output))


@releases_scratch
def recommend_unpersonalised(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pool_share: float = defaults.EXACT_POOL_FRACTION,
    seed: int = defaults.SEED,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Generate baseline recommendations, using the lowest sampled user ids as neighbours.

    This is what a neighbourhood recommender returns when all users tie on similarity. Publishes
    the recommendations as CSV files.
    """
    ratings, visitors, movies = read_tables(
        spark, source, "ratings", "visitors", "movies"
    )
    pool = materialize(sampling.exact_pool(ratings, pool_share, seed))
    recs = baselines.lowest_id_recommendations(pool, visitors, neighbours, list_length)
    recs = recommend.attach_movie_details(recs, movies)
    return _publish_csv(recs, movies, Output(spark, output))


@releases_scratch
def recommend_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    measure: Measure = "cosine",
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    pool_share: float = 1.0,
    seed: int = defaults.SEED,
    min_support: int = 1,
    only_unseen: bool = False,
) -> DataFrame:
    """Recommend movies for each browser session from its latest slider ratings.

    By default neighbours come from all users, and movies rated in the session are not excluded.
    """
    answers, ratings, movies = read_tables(
        spark, source, "answers", "ratings", "movies"
    )
    targets = as_targets(
        sessions.drop_unrated_answers(sessions.latest_answers(answers)), "session_id"
    )
    index = UserIndex(
        highest_ratings(sampling.exact_pool(ratings, pool_share, seed)), measure
    )
    options = {
        "others_only": False,
        "min_support": min_support,
        "only_unseen": only_unseen,
    }
    recs = recommend.recommend(
        index, targets, movies, neighbours, list_length, **options
    )
    return Output(spark, output).replace(
        _LISTS, recs.withColumnRenamed("target_id", "session_id")
    )


@releases_scratch
def recommend_each_submit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    measure: Measure = "cosine",
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    pool_share: float = 1.0,
    seed: int = defaults.SEED,
    min_support: int = 1,
    only_unseen: bool = False,
) -> DataFrame:
    """Recommend movies for each submit event from the session's ratings as of that event.

    This replays what the page shows: a visitor who keeps rating and submits again gets a new
    list, and one who never submits gets none. Parameters match ``recommend_sessions``.
    """
    answers, actions, movies = read_tables(
        spark, source, "answers", "page_actions", "movies"
    )
    submits, _ = number_rows(
        sessions.submits(actions), ["session_id", "seq"], "target_id"
    )
    submit_keys = submits.selectExpr("target_id", "session_id", "seq AS submit_seq")
    submitted_ratings = sessions.submitted_ratings(answers, submits).join(
        submit_keys, ["session_id", "submit_seq"]
    )
    pool = sampling.exact_pool(read_table(spark, source, "ratings"), pool_share, seed)
    targets = materialize(submitted_ratings)
    index = UserIndex(highest_ratings(pool), measure)
    options = {
        "others_only": False,
        "min_support": min_support,
        "only_unseen": only_unseen,
    }
    recs = recommend.recommend(
        index, targets, movies, neighbours, list_length, **options
    )
    return Output(spark, output).replace(
        _LISTS, submit_keys.join(recs, "target_id").drop("target_id")
    )


@releases_scratch
def recommend_csv_to_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    ratings_csv: str | None = None,
    movies_csv: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Read ratings and movies from CSV, write recommendations to CSV and return them as stored.

    ``ratings_csv`` and ``movies_csv`` are the input directories. If either is omitted, the
    source table is exported to CSV and published with the recommendations, so that downstream
    consumers can reproduce the run.
    """
    targets = visitor_targets(spark, source)
    with Output(spark, output).publish() as version:
        ratings_csv = ratings_csv or _export(spark, source, "ratings", version)
        ratings = scan_ratings_csv(spark, ratings_csv)
        num_lines = count_lines(spark, ratings_csv)
        movies = scan_movies_csv(
            spark, movies_csv or _export(spark, source, "movies", version)
        )
        index = UserIndex(highest_ratings(ratings, packed=True, num_rows=num_lines))
        recs = rename_target_to_user(
            recommend.recommend(index, targets, movies, neighbours, list_length)
        )
        return version.write_csv(
            _LISTS, recs.select("user_id", "rank", *DISPLAY_COLUMNS)
        )


@releases_scratch
def recommend_new_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    min_support: int = defaults.MIN_SUPPORT,
) -> DataFrame:
    """Recommend only unseen movies rated by at least ``min_support`` neighbours.

    If a visitor also appears in the rating history, the movies they rated there count as seen.
    """
    targets = visitor_targets(spark, source)
    movies = read_table(spark, source, "movies")
    index = history_index(spark, source)
    visitor_ids = targets.select("target_id").distinct().toDF("other_id")
    seen = targets.union(index.ratings_of(visitor_ids))
    candidates = recommend.filter_candidates(
        _score_movies(index, targets, neighbours), seen, movies, min_support
    )
    recs = recommend.attach_movie_details(
        recommend.top_n_movies(candidates, list_length), movies
    )
    return Output(spark, output).replace(_LISTS, rename_target_to_user(recs))


@releases_scratch
def recommend_existing_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_movies: int = defaults.MIN_ESTABLISHED_MOVIES,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    min_support: int = defaults.MIN_SUPPORT,
) -> DataFrame:
    """Recommend movies for established users, using only other established users as neighbours.

    Publishes ``neighbours`` and ``recommendations`` together.
    """
    movies = read_table(spark, source, "movies")
    ratings = materialize(
        filter_established_users(history_cells(spark, source), min_movies)
    )
    index = UserIndex(ratings)
    targets = as_targets(ratings)
    with Output(spark, output).publish() as version:
        nearest = _write_neighbours(version, index.nearest(targets, neighbours))
        scores = recommend.neighbour_movie_scores(index, nearest)
        candidates = recommend.filter_candidates(scores, targets, movies, min_support)
        return version.write(
            _LISTS,
            rename_target_to_user(recommend.top_n_movies(candidates, list_length)),
        )


@releases_scratch
def approx_recommend_all_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    min_support: int = defaults.MIN_SUPPORT,
    quality: float = defaults.NEIGHBOUR_QUALITY,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Recommend unseen movies for all users using approximate nearest neighbours.

    Movies rated by at least ``min_support`` neighbours rank first, then the rest, each by score.
    Short lists are padded with the most rated movies; ``origin`` identifies each row's source.
    Publishes ``neighbours`` and ``recommendations`` together.
    """
    movies = read_table(spark, source, "movies")
    ratings = history_cells(spark, source)
    seen = as_targets(ratings)
    popular = popular_catalog(ratings, movies, min_ratings=1)
    index = UserIndex(ratings)
    nearest = approximate_neighbours(index, neighbours, quality, seed)

    def recommend_batch(
        batch_neighbours: DataFrame, batch_seen: DataFrame
    ) -> DataFrame:
        scores = recommend.neighbour_movie_scores(index, batch_neighbours)
        candidates = recommend.filter_candidates(scores, batch_seen, movies)
        return recommend.top_n_movies(
            candidates, list_length, preferred_support=min_support
        )

    with Output(spark, output).publish() as version:
        recs = recommend.recommend_in_batches(
            _write_neighbours(version, nearest), seen, recommend_batch
        )
        target_ids = seen.select("target_id").distinct()
        padded_recs = recommend.fill_with_popular(
            target_ids, recs, seen, popular, list_length
        )
        return version.write(_LISTS, rename_target_to_user(padded_recs))


@releases_scratch
def recommend_item_based(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend movies correlated with those the visitor rated, with no user similarity search."""
    targets = visitor_targets(spark, source)
    movies = read_table(spark, source, "movies")
    correlated = movie_pairs.most_correlated_movies(
        history_cells(spark, source), neighbours
    )
    scores = recommend.item_based_scores(targets, correlated)
    recs = recommend.top_n_movies(
        recommend.filter_candidates(scores, targets, movies), list_length
    )
    return Output(spark, output).replace(_LISTS, rename_target_to_user(recs))


@releases_scratch
def recommend_with_fallback(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Recommend movies for every visitor, padding short lists with popular unseen movies."""
    targets = visitor_targets(spark, source)
    visitor_ids = all_visitor_ids(spark, source)
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    scores = _score_movies(history_index(spark, source), targets, neighbours)
    recs = recommend.top_n_movies(
        recommend.filter_candidates(scores, targets, movies), list_length
    )
    popular = popular_catalog(ratings, movies, min_ratings)
    padded_recs = recommend.fill_with_popular(
        visitor_ids, recs, targets, popular, list_length
    )
    return Output(spark, output).replace(
        _LISTS, rename_target_to_user(padded_recs.drop("support"))
    )


def recommend_per_genre(
    spark: SparkSession,
    source: str,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    shelf_length: int = 3,
) -> DataFrame:
    """Return the top ``shelf_length`` unseen movies per visitor and genre, by neighbour score."""
    targets = visitor_targets(spark, source)
    movies = read_table(spark, source, "movies")
    scores = _score_movies(history_index(spark, source), targets, neighbours)
    unseen = recommend.exclude_seen(scores, targets)
    return rename_target_to_user(
        recommend.top_n_per_genre(unseen, movies, shelf_length)
    )


def recommendation_exposure(
    spark: SparkSession,
    source: str,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Report how often each catalog movie is recommended, including those with no exposure."""
    targets = visitor_targets(spark, source)
    movies = read_table(spark, source, "movies")
    ratings = history_cells(spark, source)
    recs = recommend.top_n_movies(
        _score_movies(UserIndex(ratings), targets, neighbours), list_length
    )
    return evaluation.compute_exposure(recs, ratings, movies)


@releases_scratch
def recommendation_holdout_hits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Run a leave-one-out evaluation, holding out each visitor's highest-rated movie.

    Publishes the ``outcomes`` and a ``summary`` with hit rate, prediction coverage and error.
    """
    targets = visitor_targets(spark, source)
    index = history_index(spark, source)
    outcomes = rename_target_to_user(
        evaluation.evaluate_leave_one_out(index, targets, neighbours, list_length)
    )
    with Output(spark, output).publish() as version:
        outcomes = version.write("outcomes", outcomes)
        version.write("summary", evaluation.holdout_summary(outcomes))
    return outcomes


@releases_scratch
def recommender_backtest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut_off: date = defaults.BACKTEST_CUT_OFF,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Backtest the neighbourhood recommender against a popularity baseline.

    Both methods train on ratings before ``cut_off`` and are evaluated on the movies users liked
    later. Publishes each user's ``outcomes`` and a ``summary`` per method.
    """
    train_ratings, test_likes = backtest.split_at(
        read_table(spark, source, "ratings"), cut_off
    )
    outcomes = rename_target_to_user(
        backtest.compare_methods(train_ratings, test_likes, neighbours, list_length)
    )
    with Output(spark, output).publish() as version:
        outcomes = version.write("outcomes", outcomes)
        version.write("summary", backtest.summarise(outcomes))
    return outcomes


def neighbour_method_agreement(
    spark: SparkSession, source: str, neighbours: int = defaults.NUM_NEIGHBOURS
) -> DataFrame:
    """Measure the overlap between each visitor's cosine and Pearson neighbours."""
    targets = visitor_targets(spark, source)
    visitor_ids = all_visitor_ids(spark, source)
    index = history_index(spark, source, "cosine")
    cosine_neighbours = index.nearest(targets, neighbours)
    pearson_neighbours = UserIndex(index.users.table, "pearson").nearest(
        targets, neighbours
    )
    return rename_target_to_user(
        evaluation.neighbour_agreement(
            visitor_ids, cosine_neighbours, pearson_neighbours
        )
    )


def pool_size_effect(
    spark: SparkSession,
    source: str,
    percents: tuple[int, ...] = (10, 40),
    neighbours: int = defaults.NUM_NEIGHBOURS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Measure how neighbour similarity improves with sample size, to help tune ``pool_share``."""
    targets = visitor_targets(spark, source)
    visitor_ids = all_visitor_ids(spark, source)
    ratings = highest_ratings(read_table(spark, source, "ratings"))
    pool_metrics = evaluation.compare_pool_sizes(
        ratings, targets, visitor_ids, percents, neighbours, seed
    )
    return rename_target_to_user(pool_metrics)


def _score_movies(index: UserIndex, targets: DataFrame, k: int) -> DataFrame:
    return recommend.neighbour_movie_scores(index, index.nearest(targets, k))


def _publish_csv(recs: DataFrame, movies: DataFrame, output: Output) -> DataFrame:
    with output.publish() as version:
        stored_recs = version.write_csv(_LISTS, rename_target_to_user(recs))
    # CSV cannot distinguish empty strings from nulls, so rejoin the details from the catalog.
    return recommend.attach_movie_details(stored_recs.drop(*DISPLAY_COLUMNS), movies)


def _write_neighbours(version: Version, nearest: DataFrame) -> DataFrame:
    return version.write("neighbours", rename_target_to_user(nearest)).toDF(
        *nearest.columns
    )


def _export(spark: SparkSession, source: str, table: str, version: Version) -> str:
    version.write_csv(table, with_csv_headers(read_table(spark, source, table), table))
    return version.path(table)
