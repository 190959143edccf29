"""A small synthetic dataset that combines the edge cases the input schemas allow.

The data is skewed: one user, movie, session and title each account for about a third of their
table. It also covers 64-bit and negative ids, users with identical ratings, and boundary values.
"""

from math import nan
from random import Random

from tastemesh.functions.ratings import RATING_LABELS
from tests.support import SECONDS_PER_DAY, BASE_EPOCH, to_micros

# All titles, tags and malformed CSV lines below are synthetic test data.
_TITLES = [
    None,
    "",
    "  ",
    "Café Ünïon (1999)",
    "Cafe\u0301 ünïon (1999) ",
    'The "Long", Way\\ (2004)',
    "Two\nLines\r\nMore (2010)",
    "Ends in a Break (2001)\n",
    "İZ ΟΔΟΣ (1987)",
    "i\u0307z οδος (1987)",
    "Serial (2007–2009)",
    "#霧 🌙 (2020)",
]
_GENRES = [
    None,
    "",
    "Drama",
    "Drama|Comedy",
    "Drama|Drama|",
    "|Musical|Sci-Fi",
    "Music|drama| Comedy",
    "Film-Noir|Noir|Sci Fi",
    "(no genres listed)",
    "A|Ｚ|🎬",
]
_TAGS = [
    None,
    "",
    " ",
    "Slow",
    " slow ",
    "SLOW",
    "İyi",
    "ΟΔΟΣ",
    "\tslow",
    "ｚ",
    "🌙",
    "b",
    'c,"d"',
]
_LABELS = [None, "", "good", "Good ", *RATING_LABELS]
_RATING_LINES = [
    "1,2,3.5,4",
    "1,2,3.5,4\r",
    "1,2,3.5,4\r\r",
    "1,2,,9999999999",
    "007,0,05.000,0",
    "1,2,0.50,4",
    "1,2,4.,4",
    "1,2,.5,4",
    "1,2,0,4",
    "1,2,5.5,4",
    "1,2,3.25,4",
    "1,2,NaN,4",
    "1,2,1e0,4",
    "1,2,3,10000000000",
    "999999999999999999,2,3,4",
    "1000000000000000000,2,3,4",
    "١,2,3,4",
    " 1,2,3,4",
    '"1",2,3,4',
    "-1,2,3,4",
    "1,2,3",
    "1,2,3,4,",
    ",,,",
    "",
    "userId,movieId,rating,timestamp",
]
_CATALOG_LINES = [
    "{id},Plain,Drama,7.5",
    '{id},"A, ""B"" \\",,N/A\r',
    '"{id}", padded ,"",08',
    '{id},"""",x,"7,1"',
    '{id},"unclosed,Drama,7',
    '{id},stray"quote,Drama,7',
    '{id},"closed"early,Drama,7',
    "{id},,,",
    "{id},too,few",
    "{id},too,many,7,8",
    "x{id},Name,Drama,7",
    ",Name,Drama,7",
    '{id},"' + 'long "" ,' * 3000 + '",Drama,1.',
    "",
    "movieId,title,genres,IMDB Score",
]
_VALID_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]
_INVALID_RATINGS = [None, nan, 0.0, -1.0, 0.25, 3.75, 5.5]

MOVIE_IDS = [2**40, -3, *range(1, 139)]
USER_IDS = [2**41, -7, *range(1, 399)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(7)
    answers, actions = _make_session_events(rng)
    tables = {
        "ratings": _ratings(rng),
        "movie_tags": [
            (
                _sample_skewed_id(rng, USER_IDS),
                _sample_skewed_id(rng, MOVIE_IDS),
                rng.choice(_TAGS),
                i % 3,
            )
            for i in range(600)
        ],
        "visitors": _make_visitor_ratings(rng),
        "submissions": _make_submissions(rng),
        "answers": answers,
        "page_actions": actions,
        "rating_feed": _feed(rng),
    }
    for rows in tables.values():
        rows.extend(rng.sample(rows, len(rows) // 10))
        rng.shuffle(rows)
    return {**tables, **_make_catalog_tables(rng), **_make_raw_line_tables(rng)}


def _sample_skewed_id(rng: Random, ids: list[int]) -> int:
    return ids[0] if rng.random() < 1 / 3 else ids[int(len(ids) * rng.random() ** 2.5)]


def _stars(rng: Random) -> float | None:
    return rng.choice(_INVALID_RATINGS if rng.random() < 0.1 else _VALID_RATINGS)


def _ratings(rng: Random) -> list[tuple]:
    epochs = [
        -1,
        0,
        BASE_EPOCH - 1,
        BASE_EPOCH,
        *(BASE_EPOCH - 200 * SECONDS_PER_DAY * i for i in range(1, 6)),
    ]
    pairs = [(USER_IDS[0], rng.choice(MOVIE_IDS[:-4])) for _ in range(2500)]
    for user_id in USER_IDS[1:300]:
        count = rng.choice([1, 4, 9, 50])
        pairs += [
            (user_id, _sample_skewed_id(rng, MOVIE_IDS[:-4])) for _ in range(count)
        ]
    rows = [(*pair, _stars(rng), rng.choice(epochs)) for pair in pairs]
    identical_ratings = [
        (user_id, movie_id, 4.0, 0)
        for user_id in USER_IDS[300:]
        for movie_id in MOVIE_IDS[:3]
    ]
    return [*rows, *identical_ratings, (900, 1, None, 0), (901, 777, 5.0, 0)]


def _make_visitor_ratings(rng: Random) -> list[tuple]:
    visitor_ids = [USER_IDS[0], *range(1, 40), *range(1000, 1020)]
    rating_values = [*_VALID_RATINGS, nan, -2]
    rows = [
        (
            _sample_skewed_id(rng, visitor_ids),
            _sample_skewed_id(rng, MOVIE_IDS),
            rng.choice(rating_values),
        )
        for _ in range(400)
    ]
    return [*rows, (2000, 888, 5.0), (2001, 1, 0.0), (2002, 1, -1.0), (901, 777, 5.0)]


def _make_submissions(rng: Random) -> list[tuple]:
    def make_record() -> dict | None:
        values = {"user_id": rng.choice([1, 1, 1, None]), "rating": _stars(rng)}
        movie_id = rng.choice([None, *MOVIE_IDS[:12]])
        return {**values, "movie_id": movie_id} if rng.random() < 0.9 else None

    payloads = [
        None,
        [],
        *([make_record() for _ in range(rng.randint(1, 6))] for _ in range(30)),
    ]
    return [
        (i, to_micros(BASE_EPOCH + i), records) for i, records in enumerate(payloads)
    ]


def _make_session_events(rng: Random) -> tuple[list[tuple], list[tuple]]:
    answers, actions = [], []
    for seq in range(1200):
        session_id = _sample_skewed_id(rng, list(range(80)))
        event = (
            session_id,
            seq,
            to_micros(BASE_EPOCH + rng.uniform(-1, 9) * SECONDS_PER_DAY),
        )
        event_type_draw = rng.random()
        if event_type_draw < 0.75:
            answers.append(
                (*event, _sample_skewed_id(rng, MOVIE_IDS), rng.choice(_LABELS))
            )
        if event_type_draw > 0.7:
            actions.append(
                (*event, rng.choice(["open", "refresh", "submit", "submit"]))
            )
    return answers, [*actions, (99, 1, to_micros(BASE_EPOCH), "submit")]


def _feed(rng: Random) -> list[tuple]:
    rows = []
    for i in range(1500):
        epoch = BASE_EPOCH + 1800 * rng.randrange(300) + rng.choice([0, 0, 1, -1])
        delay = rng.choice(
            [
                0,
                0,
                5,
                60,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 1e-6,
                -SECONDS_PER_DAY,
                -SECONDS_PER_DAY - 1e-6,
                3 * SECONDS_PER_DAY,
            ]
        )
        values = [
            _sample_skewed_id(rng, USER_IDS[:60]),
            _sample_skewed_id(rng, MOVIE_IDS),
            _stars(rng),
            epoch,
        ]
        values = [None if rng.random() < 0.02 else value for value in values]
        rows.append((2**33 + i, *values, to_micros(epoch) + to_micros(delay)))
    return [*rows, (1, USER_IDS[0], MOVIE_IDS[0], 0.0, 2**62, to_micros(BASE_EPOCH))]


def _make_catalog_tables(rng: Random) -> dict[str, list[tuple]]:
    movies = [
        (
            movie_id,
            rng.choice(
                ["Same (2000)", rng.choice(_TITLES), f"{movie_id} (19{movie_id % 9}5)"]
            ),
            rng.choice(_GENRES),
            rng.choice(
                [
                    None,
                    "",
                    "elsewhere",
                    f"https://films.example.org/title/tt0{movie_id}/",
                ]
            ),
            rng.choice([None, 1.0, 6.3, 10.0]),
            rng.choice([None, "", " ", "poster.jpg"]),
        )
        for movie_id in MOVIE_IDS
        if movie_id % 13 != 2
    ]
    links = [
        (
            movie_id,
            rng.choice([None, "", f"0{movie_id}", f"0{movie_id}"]),
            rng.choice([None, 5]),
        )
        for movie_id in [*MOVIE_IDS, 555]
        if movie_id % 11 != 3
    ]
    return {"movies": movies, "movie_links": links}


def _make_raw_line_tables(rng: Random) -> dict[str, list[tuple]]:
    rating_files = [
        ["\ufeffuserId,movieId,rating,timestamp\r", *_RATING_LINES],
        ["1,2,3,4"],
    ]
    headers = [
        "\ufeffmovieId,title,genres,IMDB Score\r",
        '"movieId",Poster,"Imdb Link",imdbId',
        "movieId,genres,title,IMDB Score",
        "id,title,genres,IMDB Score",
    ]
    movie_ids = [1, 3, 4, 5, 600, 601]
    catalog_files = [
        [header, *(line.format(id=rng.choice(movie_ids)) for line in _CATALOG_LINES)]
        for header in headers
    ]
    return {
        name: [
            (file_id, line_no, line)
            for file_id, lines in enumerate(files)
            for line_no, line in enumerate(lines, 1)
        ]
        for name, files in (
            ("rating_lines", rating_files),
            ("catalog_lines", catalog_files),
        )
    }
