"""Onboarding slates satisfy the selection rules and follow the expected distribution."""

from collections import Counter, defaultdict
from itertools import permutations
from math import sqrt

import pytest

from tastemesh.plans import onboarding
from tastemesh.sources.outputs import Output
from tests.support import collect_sorted_rows, write_tables

NUM_SLATES = 12_000

# Movie 7 is unrated, so no popular movie is a Western. Jazz is listed only once.
MOVIES = [
    (1, "Twin", "Music|Drama"),
    (2, "Twin", "Musical"),
    (3, None, "Drama|Musical"),
    (4, None, "Drama"),
    (5, "Solo", "Drama|Jazz"),
    (6, "Twin", "Drama"),
    (7, "Unseen", "Western|Western|Music"),
]
RATINGS = [
    (user, movie, 1.0 + movie % 4, 0) for movie in range(1, 7) for user in range(2)
]
ACTIONS = [
    (slate // 3, slate % 3, 0, ("open", "refresh")[slate % 2])
    for slate in range(NUM_SLATES)
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    actions = [*ACTIONS, *ACTIONS[:50], (0, 9, 0, "submit")]
    source_dir = tmp_path_factory.mktemp("slates")
    return write_tables(
        source_dir, movies=MOVIES, ratings=RATINGS, page_actions=actions
    )


def _count_slates(slots) -> Counter:
    slates = defaultdict(tuple)
    for session, seq, *selection in collect_sorted_rows(
        slots, "session_id", "seq", "slot", "genre", "movie_id"
    ):
        slates[session, seq] += (tuple(selection),)
    return Counter(slates.values())


def _assert_distributed_as(counts: Counter, probabilities: dict[tuple, float]) -> None:
    assert counts.keys() == probabilities.keys()
    assert counts.total() == NUM_SLATES
    for slate, probability in probabilities.items():
        assert counts[slate] == pytest.approx(
            NUM_SLATES * probability, abs=4.5 * sqrt(NUM_SLATES * probability)
        )


def _enumerate_slate_probabilities(genres, slot=1, used_titles=()):
    """Yield each possible slate for the given genres with its probability."""
    if not genres:
        yield (), 1.0
        return
    candidates = [
        movie
        for movie in MOVIES[:6]
        if genres[0] in movie[2] and movie[1] not in used_titles
    ]
    if not candidates:
        yield from _enumerate_slate_probabilities(genres[1:], slot + 1, used_titles)
    for movie_id, title, _ in candidates:
        for rest, probability in _enumerate_slate_probabilities(
            genres[1:], slot + 1, (*used_titles, title)
        ):
            yield ((slot, genres[0], movie_id), *rest), probability / len(candidates)


def test_random_slates_sample_uniformly_from_remaining_candidates(spark, source):
    genre_orders = list(permutations(["Music", "Musical", "Drama", "Western"], 3))
    probabilities = Counter()
    for genres in genre_orders:
        for slate, probability in _enumerate_slate_probabilities(genres):
            probabilities[slate] += probability / len(genre_orders)
    slots = onboarding.seed_movies_random(spark, source, min_ratings=2, more_than=1)
    _assert_distributed_as(_count_slates(slots), probabilities)


def test_top_slates_sample_genres_uniformly_and_select_top_rated_movie(
    spark, source, output
):
    top_movies = {"Music": 3, "Musical": 3, "Drama": 3, "Jazz": 5, "Western": None}
    genre_orders = list(permutations(top_movies, 3))
    probabilities = {}
    for genres in genre_orders:
        selections = [
            (slot, genre, top_movies[genre])
            for slot, genre in enumerate(genres, 1)
            if top_movies[genre]
        ]
        probabilities[tuple(selections)] = 1 / len(genre_orders)
    slots = onboarding.seed_movies_top(spark, source, output, min_ratings=2)
    _assert_distributed_as(_count_slates(slots), probabilities)
    posters = (
        Output(spark, output).current("slates").select("imdb_link", "poster").distinct()
    )
    assert collect_sorted_rows(posters) == [(None, "default_image.jpeg")]


def test_slates_depend_on_the_seed_and_not_on_row_order(
    spark, source, tmp_path, many_partitions
):
    reversed_source = write_tables(
        tmp_path,
        movies=MOVIES[::-1],
        ratings=RATINGS[::-1],
        page_actions=ACTIONS[299::-1],
    )

    def sample_slates(source_dir: str, seed: int) -> list[tuple]:
        slots = onboarding.seed_movies_random(
            spark, source_dir, min_ratings=2, more_than=1, seed=seed
        )
        return collect_sorted_rows(slots.where("session_id < 100"))

    assert (
        sample_slates(source, 42)
        == sample_slates(reversed_source, 42)
        != sample_slates(reversed_source, 43)
    )


@pytest.mark.parametrize(("more_than", "filled"), [(4, [(1, "Drama")]), (5, [])])
def test_fewer_genres_than_slots_shorten_the_slate(spark, source, more_than, filled):
    slots = onboarding.seed_movies_random(
        spark, source, min_ratings=2, more_than=more_than
    )
    assert collect_sorted_rows(slots.select("slot", "genre").distinct()) == filled
