"""Default product settings shared across jobs. Job arguments can override them."""

from datetime import date

# Minimum number of ratings for a movie to count as popular.
MIN_RATINGS = 50

# A genre is frequent when its count in the catalog exceeds this threshold.
FREQUENT_GENRE_MOVIES = 50

# Minimum number of rated movies for a user to count as established.
MIN_ESTABLISHED_MOVIES = 20

# Number of movies shown to a new visitor on each page load.
SLATE_SIZE = 3

# Number of nearest neighbours: similar users per visitor, or similar movies per movie.
NUM_NEIGHBOURS = 30

# Number of movies in a recommendation list.
NUM_RECOMMENDATIONS = 20

# Fractions of all users sampled into the exact and Bernoulli candidate pools.
EXACT_POOL_FRACTION = 0.1
BERNOULLI_POOL_FRACTION = 0.4

# All sampling is deterministic, based on a hash of this seed and the row keys.
SEED = 42

# Image shown for a movie without a poster.
DEFAULT_POSTER = "default_image.jpeg"

# Minimum cosine similarity for two movies to count as near duplicates.
STRONG_SIMILARITY_THRESHOLD = 0.2

# Target ratio of the approximate neighbours' total similarity to that of the exact neighbours.
NEIGHBOUR_QUALITY = 0.925

# Minimum number of neighbours who must have rated a movie for it to be recommended as new.
MIN_SUPPORT = 2

# Number of latent factors per user and per movie in a factor model.
NUM_FACTORS = 10

# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0

# Backtests train on the ratings before this date.
BACKTEST_CUT_OFF = date(2024, 1, 1)
