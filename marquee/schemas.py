"""Table schemas, the genre placeholder and default thresholds."""

from pyspark.sql import types as T

# Genre text the catalog uses for a title without genres; it is kept in the
# cleaned lists and counts, and left out of the genre vocabulary only.
NO_GENRES = "(no genres listed)"

# Default thresholds of the gold layer and the recommender.
MIN_RATINGS_FOR_GOLD = 10          # gold keeps num_ratings > 10
RECOMMEND_MIN_AVERAGE = 4.0        # pool keeps rounded average_rating > 4.0
RECOMMEND_MIN_RATINGS = 50         # pool keeps num_ratings > 50
DEFAULT_TOP_N = 10
TOP_GENRES = 10

RAW_MOVIES = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RAW_RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

QUERY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("top_n", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

MOVIE_ID_TITLE_YEAR = T.StructType(MOVIES.fields[:3])

GOLD = T.StructType(MOVIES.fields + [
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("num_ratings", T.LongType()),
])

# The gold table as stored in CSV: the genre list is text.
GOLD_CSV = T.StructType(MOVIES.fields[:3] + [
    T.StructField("genres", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("num_ratings", T.LongType()),
])

# Sums of ratings: exact for ratings of usual size, and the rest beside them.
RATING_SUMS = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("rating_sum", T.DecimalType(38, 18)),
    T.StructField("rating_rest", T.DoubleType()),
    T.StructField("num_ratings", T.LongType()),
])
