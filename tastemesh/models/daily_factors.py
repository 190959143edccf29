"""An incrementally updated factor model with one version per day of the rating feed.

Each day, users who added, updated or withdrew a rating are refitted on their current ratings.
Movies are also refitted on the Sunday that ends a week with changes. All tables are append-only and
``day`` is a row's effective date, so any past version can be loaded.

Movie factors are fixed between Sundays, which makes those days independent. A backlog is therefore
processed in weekly batches, with the same result as daily runs. The batches share one cached copy
of the ratings, partitioned by user, so the history is shuffled once per run.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.dates import utc_date_of
from tastemesh.functions.scores import rmse
from tastemesh.models.factors import (
    FactorModel,
    FactorSettings,
    packed,
    predicted_rating,
)
from tastemesh.models.training import Trainer
from tastemesh.operators.feed import (
    PRECEDENCE,
    history_as_changes,
    is_valid_change,
    latest_changes,
)
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.operators.tiles import choose_num_partitions
from tastemesh.sources.outputs import Output
from tastemesh.sources.scratch import (
    cached,
    materialize,
    materialize_and_measure,
    scratch_scope,
)
from tastemesh.sources.segments import TableSpec

# Effective date of the initial version, which is trained on the rating history.
EPOCH_DATE = date(1970, 1, 1)

# Rating events per cached partition. Each partition emits one wide row per movie.
PARTITION_ROWS = 5_000_000

_VECTOR_SCHEMA = "day date, offset double, factors array<float>"

RATING_EVENTS = TableSpec(
    "statements",
    "user_id bigint, movie_id bigint, day date, rated_epoch bigint, feed_id bigint, rating double",
    by="user_id",
)
USERS = TableSpec("users", f"user_id bigint, {_VECTOR_SCHEMA}", by="user_id")
MOVIES = TableSpec("movies", f"movie_id bigint, {_VECTOR_SCHEMA}")
CONSUMED_MESSAGES = TableSpec("consumed_messages", "feed_id bigint")
REPORT = TableSpec(
    "report",
    "version_date date, num_ratings bigint, num_withdrawals bigint, users_refitted bigint,"
    " rmse double, stale_rmse double",
)

# Single-row table with the model's mean, its settings and the last published day.
_STATUS = "status"


class DailyFactors:
    """Daily versions of a factor model, published to a single output."""

    def __init__(self, output: Output):
        self._output = output

    def start(self, ratings: DataFrame, settings: FactorSettings) -> None:
        """Train and publish the initial version from the current ratings in the history."""
        store = self._output
        with store.publish() as version:
            history = store.add(
                version,
                RATING_EVENTS,
                _with_day(history_as_changes(ratings), EPOCH_DATE),
            )
            model = Trainer(
                history.select("user_id", "movie_id", "rating"), settings
            ).train()
            store.add(version, USERS, _with_day(model.users, EPOCH_DATE))
            store.add(version, MOVIES, _with_day(model.movies, EPOCH_DATE))
            version.write(_STATUS, _with_day(model.describe(), EPOCH_DATE))

    def catch_up(self, feed: DataFrame, before: date = date.max) -> None:
        """Publish a version for each day with new messages, up to but excluding ``before``.

        A message is assigned to the day it was received or, if that day is already published, to
        the day after the latest version. Its ID is committed with the version that applies it, so
        it is processed exactly once.
        """
        last_published = self._output.current(_STATUS).first().day
        effective_day = F.greatest(
            utc_date_of("received_at"), F.lit(last_published + timedelta(days=1))
        )
        unprocessed = feed.where(is_valid_change()).join(
            self._output.read(CONSUMED_MESSAGES), "feed_id", "left_anti"
        )
        messages, metrics = materialize_and_measure(
            unprocessed.withColumn("day", effective_day).where(F.col("day") < before),
            days=F.collect_set("day"),
            rows=F.count("*"),
        )
        if not (commit_days := _commit_days(last_published, metrics["days"])):
            return
        refits_movies = any(
            commit_day == _week_end_date(commit_day) for commit_day in commit_days
        )
        stored_events = self._output.read(
            RATING_EVENTS, touching=None if refits_movies else messages
        )
        events = stored_events.unionByName(latest_changes(messages, "day"))
        num_partitions = choose_num_partitions(
            feed.sparkSession, stored_events.count() + metrics["rows"], PARTITION_ROWS
        )
        by_user = events.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id", "movie_id"
        )
        with cached(by_user) as events:
            for commit_day in commit_days:
                as_of_filter = F.col("day") <= commit_day
                batch = messages.where((F.col("day") > last_published) & as_of_filter)
                with scratch_scope(feed.sparkSession):
                    self._publish_days(
                        batch, events.where(as_of_filter), num_partitions, commit_day
                    )
                last_published = commit_day

    def load(self, day: date = date.max) -> FactorModel:
        """Load the model as of the end of ``day``. Defaults to the latest version."""
        as_of_filter = F.col("day") <= day
        return FactorModel.assemble(
            self._output.current(_STATUS).first(),
            _latest_per_key(self._output.read(USERS).where(as_of_filter), "user_id"),
            _latest_per_key(self._output.read(MOVIES).where(as_of_filter), "movie_id"),
        )

    def report(self) -> DataFrame:
        """Return event counts and the previous version's RMSE for each day with changes.

        ``stale_rmse`` is the initial version's error on the same ratings, a baseline for measuring
        the benefit of daily updates.
        """
        return self._output.read(REPORT)

    def _publish_days(
        self,
        messages: DataFrame,
        events: DataFrame,
        num_partitions: int,
        commit_day: date,
    ) -> None:
        """Commit a batch of days ending on ``commit_day``.

        ``events`` holds all rating events through that day, in ``num_partitions`` partitions keyed
        by user.
        """
        store, model = self._output, self.load()
        model = replace(model, movies=broadcast_if_small(model.movies))
        with store.publish() as version:
            store.add(version, CONSUMED_MESSAGES, messages.select("feed_id").distinct())
            changes = store.add(version, RATING_EVENTS, latest_changes(messages, "day"))
            active_users = materialize(
                changes.select("user_id", F.col("day").alias("as_of")).distinct()
            )

            # A commit spans at most a week, so the join fans out each event at most seven times.
            events_as_of = events.join(active_users, "user_id").where(
                F.col("day") <= F.col("as_of")
            )
            users = model.fit_users(_current_ratings(events_as_of, "as_of"), "as_of")
            users = store.add(version, USERS, users.withColumnRenamed("as_of", "day"))
            user_versions = store.read(USERS, touching=active_users).unionByName(users)
            store.add(
                version,
                REPORT,
                self._measure(changes, active_users, user_versions, model),
            )

            if commit_day == _week_end_date(commit_day):
                all_versions = (
                    store.read(USERS)
                    .unionByName(users)
                    .repartition(num_partitions, "user_id")
                )
                latest_users = _latest_per_key(all_versions, "user_id")
                movies = replace(model, users=latest_users).fit_movies(
                    _current_ratings(events)
                )
                store.add(version, MOVIES, _with_day(movies, commit_day))
            version.write(_STATUS, _with_day(model.describe(), commit_day))

    def _measure(
        self,
        changes: DataFrame,
        active_users: DataFrame,
        user_versions: DataFrame,
        model: FactorModel,
    ) -> DataFrame:
        """Compute report rows for a batch of days during which the movie factors are fixed."""
        day = F.col("day")
        users = (
            packed(user_versions, "user")
            .join(active_users, "user_id")
            .where(day < F.col("as_of"))
            .groupBy("user_id", "as_of")
            .agg(
                F.max_by("user", day).alias("user"),
                F.max(F.when(day == EPOCH_DATE, F.col("user"))).alias("first_user"),
            )
        )
        initial_movies = packed(
            self._output.read(MOVIES).where(day == EPOCH_DATE), "first_movie"
        )
        return (
            changes.join(
                users.withColumnRenamed("as_of", "day"), ["user_id", "day"], "left"
            )
            .join(packed(model.movies, "movie"), "movie_id", "left")
            .join(initial_movies.drop("day"), "movie_id", "left")
            .withColumn("predicted", predicted_rating(model.mean))
            .withColumns({"user": F.col("first_user"), "movie": F.col("first_movie")})
            .withColumn("stars", F.nullif("rating", F.lit(0.0)))
            .groupBy(day.alias("version_date"))
            .agg(
                F.count("stars").alias("num_ratings"),
                F.count_if(F.isnull("stars")).alias("num_withdrawals"),
                F.count_distinct("user_id").alias("users_refitted"),
                rmse(F.col("predicted"), "stars").alias("rmse"),
                rmse(predicted_rating(model.mean), "stars").alias("stale_rmse"),
            )
        )


def _commit_days(last_published: date, pending_days: list[date]) -> list[date]:
    """Return the batch end dates: Sundays that end a week with changes, and the last pending day."""
    changed_days = {last_published, *pending_days} - {EPOCH_DATE}
    batch_ends = {min(_week_end_date(day), max(changed_days)) for day in changed_days}
    return sorted(day for day in batch_ends if day > last_published)


def _week_end_date(day: date) -> date:
    return day + timedelta(days=7 - day.isoweekday())


def _with_day(df: DataFrame, day: date) -> DataFrame:
    return df.withColumn("day", F.lit(day))


def _current_ratings(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest rating for each user and movie, or null if it was withdrawn."""
    latest_rating = F.max(F.struct(*PRECEDENCE))["rating"]
    grouped = events.groupBy("user_id", "movie_id", *extra_keys)
    return grouped.agg(F.when(latest_rating > 0, latest_rating).alias("rating"))


def _latest_per_key(versions: DataFrame, key: str) -> DataFrame:
    latest = F.max_by(F.struct("offset", "factors"), "day")
    return versions.groupBy(key).agg(latest.alias("newest")).select(key, "newest.*")
