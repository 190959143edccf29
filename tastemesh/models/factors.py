"""Matrix factorization model: prediction, recommendation, fold-in and persistence.

A predicted rating is the global mean plus the user and movie biases (``offset``) plus the dot
product of their latent factors. An implicit-feedback model learns which user-movie pairs were
observed rather than their rating values, and its mean and biases are 0.
"""

from dataclasses import asdict, dataclass, fields, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.arrays import dot
from tastemesh.functions.ratings import clip_to_scale
from tastemesh.models.algebra import (
    gram_matrix,
    top_n_by_dot_product,
    fit_ridge_per_key,
)
from tastemesh.operators.history import rebalance_by_user
from tastemesh.sources.outputs import Output, Version
from tastemesh.sources.scratch import materialize


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters for a factor model."""

    num_factors: int = defaults.NUM_FACTORS
    # L2 regularization on each factor vector, scaled by its number of ratings.
    penalty: float = 0.15
    # Bias shrinkage, equivalent to this many extra ratings with zero residual.
    damping: float = 4.0
    iterations: int = 8
    implicit: bool = False
    # Implicit feedback only: extra weight of an observed entry relative to an unobserved one.
    confidence: float = 10.0
    seed: int = defaults.SEED


@dataclass(frozen=True)
class FactorModel:
    """The global mean, plus ``offset`` and ``factors`` for each ``user_id`` and ``movie_id``."""

    settings: FactorSettings
    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``predicted`` rating. Unknown users and movies get zero bias and factors."""
        return (
            pairs.join(packed(self.users, "user"), "user_id", "left")
            .join(packed(self.movies, "movie"), "movie_id", "left")
            .select(*pairs.columns, predicted_rating(self.mean).alias("predicted"))
        )

    def recommend(
        self,
        candidates: DataFrame,
        seen: DataFrame,
        n: int,
        carried: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top ``n`` unseen candidates, ranked by unclipped prediction.

        ``seen`` has one row per user and ``movie_id``, or one row per user with a ``movies`` array.
        ``carried`` has at most one row per user, whose columns pass through to the result.
        """
        if "movies" not in seen.columns:
            seen = seen.groupBy("user_id").agg(
                F.collect_set("movie_id").alias("movies")
            )
        vector = _prepend_to_factors(self.mean + F.col("offset"), F.lit(1.0)).alias(
            "vector"
        )
        users = self.users.join(seen.select("user_id", "movies"), "user_id", "left")
        users = users.select("user_id", vector, F.col("movies").alias("seen"))
        if carried is not None:
            users = users.join(carried, "user_id", "left")
        movies = self.movies.join(candidates, "movie_id", "left_semi").select(
            "movie_id", _prepend_to_factors(F.lit(1.0), F.col("offset")).alias("vector")
        )
        targets = users.withColumnRenamed("user_id", "target_id")
        recommendations = top_n_by_dot_product(targets, self.users.count(), movies, n)
        return recommendations.withColumnRenamed("target_id", "user_id")

    def similar_movies(self, candidates: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` other candidates for each candidate by factor cosine similarity."""
        unit_vector = F.transform("factors", lambda factor: factor / F.col("length"))
        movies = materialize(
            self.movies.join(candidates, "movie_id", "left_semi")
            .withColumn("length", F.sqrt(dot("factors", "factors")))
            .where(F.col("length") > 0)
            .select("movie_id", unit_vector.alias("vector"))
        )
        targets = movies.selectExpr(
            "movie_id AS target_id", "vector", "array(movie_id) AS seen"
        )
        nearest = top_n_by_dot_product(targets, movies.count(), movies, n)
        return nearest.select(
            F.col("target_id").alias("movie_id"),
            "rank",
            F.col("movie_id").alias("other_id"),
            F.col("score").alias("similarity"),
        )

    def fit_users(self, ratings: DataFrame, *extra_keys: str) -> DataFrame:
        """Fit the bias and factors of each user in ``ratings``, holding the movies fixed."""
        keys = ["user_id", *extra_keys]
        return self._fit(rebalance_by_user(ratings), keys, self.movies, "movie_id")

    def fit_movies(self, ratings: DataFrame) -> DataFrame:
        """Fit the bias and factors of each movie in ``ratings``, holding the users fixed."""
        return self._fit(ratings, ["movie_id"], self.users, "user_id")

    def fold_in(self, ratings: DataFrame) -> Self:
        """Return a copy with the same movies and only the users fitted from ``ratings``."""
        return replace(self, users=materialize(self.fit_users(ratings)))

    def save(self, version: Version) -> Self:
        """Write the model to an output version and return the saved copy."""
        version.write("model_settings", self.describe())
        return replace(
            self,
            users=version.write("model_users", self.users),
            movies=version.write("model_movies", self.movies),
        )

    @classmethod
    def load(cls, output: Output) -> Self:
        """Load the model most recently saved to ``output``."""
        return cls.assemble(
            output.current("model_settings").first(),
            output.current("model_users"),
            output.current("model_movies"),
        )

    def describe(self) -> DataFrame:
        """Return a single-row DataFrame with the global mean and the settings."""
        values = {"mean": self.mean, **asdict(self.settings)}
        one_row = self.users.sparkSession.range(1, numPartitions=1)
        return one_row.select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )

    @classmethod
    def assemble(cls, metadata: Row, users: DataFrame, movies: DataFrame) -> Self:
        """Build a model from a ``describe`` row and the user and movie factor tables."""
        settings = {
            field.name: metadata[field.name] for field in fields(FactorSettings)
        }
        return cls(FactorSettings(**settings), metadata["mean"], users, movies)

    def _fit(
        self,
        ratings: DataFrame,
        keys: list[str],
        fixed_factors: DataFrame,
        join_key: str,
    ) -> DataFrame:
        zeros = F.array_repeat(F.lit(0.0), self.settings.num_factors)
        joined = ratings.join(fixed_factors, join_key, "left").withColumns(
            {
                "offset": F.coalesce("offset", F.lit(0.0)),
                "factors": F.coalesce("factors", zeros),
            }
        )
        if self.settings.implicit:
            return self._fit_presence(joined, keys, fixed_factors)
        return self._fit_stars(joined, keys)

    def _fit_stars(self, df: DataFrame, keys: list[str]) -> DataFrame:
        rank = self.settings.num_factors
        residual = F.col("rating") - self.mean - F.col("offset")
        fitted = fit_ridge_per_key(
            df.withColumns({"x": _prepend_to_factors(F.lit(1.0)), "y": residual}),
            keys,
            penalties=[0.0] + [self.settings.penalty] * rank,
            shared=np.diag([self.settings.damping] + [0.0] * rank),
        )
        bias = F.col("solution")[0].cast("double").alias("offset")
        return fitted.select(*keys, bias, F.slice("solution", 2, rank).alias("factors"))

    def _fit_presence(
        self, df: DataFrame, keys: list[str], fixed_factors: DataFrame
    ) -> DataFrame:
        rank = self.settings.num_factors
        weight = self.settings.confidence
        fitted = fit_ridge_per_key(
            df.withColumns({"x": F.col("factors"), "y": F.lit((1 + weight) / weight)}),
            keys,
            penalties=[self.settings.penalty / weight] * rank,
            # Unobserved entries shrink all vectors towards 0 via the fixed factors' Gram matrix.
            shared=gram_matrix(fixed_factors, F.col("factors"), rank) / weight,
        )
        return fitted.select(
            *keys, F.lit(0.0).alias("offset"), F.col("solution").alias("factors")
        )


def packed(df: DataFrame, struct_name: str) -> DataFrame:
    """Nest ``offset`` and ``factors`` in a struct column, typically ``user`` or ``movie``."""
    return df.withColumn(struct_name, F.struct("offset", "factors")).drop(
        "offset", "factors"
    )


def predicted_rating(mean: float) -> Column:
    """Compute the clipped prediction from the ``packed`` structs, either of which may be null."""
    terms = (
        F.col("user.offset"),
        F.col("movie.offset"),
        dot("user.factors", "movie.factors"),
    )
    return clip_to_scale(mean + sum(F.coalesce(term, F.lit(0.0)) for term in terms))


def _prepend_to_factors(*leading: Column) -> Column:
    return F.concat(F.array(*leading), F.col("factors").cast("array<double>"))
