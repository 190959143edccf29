"""Cold-start slates: the few movies a new visitor is asked to rate.

Genres and candidate movies are indexed once. Sampling hashes the slate key to an index and looks it
up, so the cost per slate is independent of the number of candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.draws import draw_position
from tastemesh.operators.genres import movies_mentioning
from tastemesh.operators.ordering import first_unblocked_ranks, number_rows, top_k
from tastemesh.operators.popularity import popularity_order, rank_by_popularity
from tastemesh.sources.scratch import materialize


def page_loads(actions: DataFrame) -> DataFrame:
    """Return the ``session_id`` and ``seq`` of each page load or refresh, one row per slate."""
    loads = actions.where(F.col("kind").isin("open", "refresh"))
    return loads.select("session_id", "seq").distinct()


def sample_genres(
    slates: DataFrame,
    genres: DataFrame,
    size: int = defaults.SLATE_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample genres without replacement into ``genre_1``, ``genre_2``, etc., null once exhausted.

    Any other columns of ``genres`` are included with the same slot suffix.
    """
    indexed, num_genres = number_rows(genres, ["genre"], "number")
    index_cols = []
    for slot in _slots(size):
        excluded = [
            F.struct(F.col(index_col).alias("first"), F.lit(1))
            for index_col in index_cols
        ]
        index = draw_position(
            F.lit(1), F.lit(num_genres), excluded, _slot_hash(seed, "genre", slot)
        )
        index_cols.append(f"number_{slot}")
        lookup = indexed.toDF(*(f"{name}_{slot}" for name in indexed.columns))
        slates = slates.withColumn(index_cols[-1], index).join(
            lookup, index_cols[-1], "left"
        )
    return slates.drop(*index_cols)


def random_slates(
    slates: DataFrame,
    genres: DataFrame,
    popular: DataFrame,
    size: int = defaults.SLATE_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Fill each slot with a random popular movie of its genre, never repeating a title.

    Candidates are indexed by genre and title, so each genre is a contiguous index range and each
    title is a subrange of it. Sampling skips the subranges of titles selected for earlier slots.
    """
    genres = materialize(genres)
    # Wrap the title in a struct to get a null-safe join key.
    candidates = movies_mentioning(popular, genres).withColumn(
        "name", F.struct("title")
    )
    candidates, _ = number_rows(candidates, ["genre", "title", "movie_id"], "number")
    span = F.struct(F.min("number").alias("first"), F.count("number").alias("size"))
    title_spans = materialize(
        candidates.groupBy("genre", "name").agg(span.alias("span"))
    )
    all_genres = genres.select("genre").unionByName(
        candidates, allowMissingColumns=True
    )

    sampled = sample_genres(
        slates, all_genres.groupBy("genre").agg(span.alias("span")), size, seed
    )
    for slot in _slots(size):
        genre_col = f"genre_{slot}"
        span = F.col(f"span_{slot}")
        excluded = []
        for prev_slot in _slots(slot - 1):
            spans = title_spans.toDF(
                genre_col, f"name_{prev_slot}", f"taken_{slot}_{prev_slot}"
            )
            sampled = sampled.join(spans, [genre_col, f"name_{prev_slot}"], "left")
            excluded.append(F.col(f"taken_{slot}_{prev_slot}"))
        index = draw_position(
            span["first"], span["size"], excluded, _slot_hash(seed, "movie", slot)
        )
        sampled = sampled.withColumn(f"number_{slot}", index)
        if slot < size:
            titles = candidates.select("number", "name").toDF(
                f"number_{slot}", f"name_{slot}"
            )
            sampled = sampled.join(titles, f"number_{slot}", "left")
    return (
        _explode_slots(sampled, "number", size)
        .join(candidates, "number")
        .drop("number", "name")
    )


def top_slates(
    slates: DataFrame,
    genres: DataFrame,
    popular: DataFrame,
    size: int = defaults.SLATE_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Fill each slot with the most popular movie of its genre. A movie may fill several slots."""
    sampled = sample_genres(slates, genres.select("genre"), size, seed)
    slots = _explode_slots(sampled, "genre", size)
    top_movies = top_movie_per_genre(movies_mentioning(popular, genres)).drop("rank")
    return slots.join(materialize(top_movies), "genre")


def top_movie_per_genre(candidates: DataFrame, n: int = 1) -> DataFrame:
    """Rank the ``n`` most popular candidates of each genre."""
    return top_k(candidates, ["genre"], popularity_order(), n)


def unshown_titles(
    answers: DataFrame, movies: DataFrame, popular: DataFrame, n: int
) -> DataFrame:
    """Rank each session's ``n`` most popular movies, excluding titles already shown."""
    # Movies sharing a title are excluded together, so only the top n per title can be returned.
    candidates = top_k(
        popular.withColumn("name", F.struct("title")), ["name"], popularity_order(), n
    )
    candidates = rank_by_popularity(candidates.drop("rank"), "place")
    titles = movies.select("movie_id", F.struct("title").alias("name"))
    blocked = (
        answers.join(
            titles.join(candidates.select("name", "place"), "name"), "movie_id"
        )
        .select("session_id", "place")
        .distinct()
    )
    requests = answers.select("session_id").distinct().withColumn("wanted", F.lit(n))
    selected = first_unblocked_ranks(requests, blocked, "session_id", n)
    return selected.join(candidates, "place").select(
        "session_id", "rank", *popular.columns
    )


def _slots(size: int) -> range:
    return range(1, size + 1)


def _slot_hash(seed: int, salt: str, slot: int) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}:{slot}"), "session_id", "seq")


def _explode_slots(slates: DataFrame, col_name: str, size: int) -> DataFrame:
    values = F.array(*(f"{col_name}_{slot}" for slot in _slots(size)))
    exploded = slates.select(
        "session_id", "seq", F.posexplode(values).alias("slot", col_name)
    )
    return exploded.withColumn("slot", F.col("slot") + 1)
