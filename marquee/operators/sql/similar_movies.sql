-- The ten movies most often liked by the same users, for every gold movie.
-- Tables: raw_movies, raw_ratings.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH movies AS (
    SELECT CAST(regexp_extract(movieId, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS movieId,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([0-9]{4}\)\n?$', ''),
                          '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           CAST(nullif(regexp_extract(coalesce(title, ''), '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
           string_split(coalesce(genres, ''), '|') AS genres
    FROM raw_movies
),
gold AS (
    SELECT movieId FROM raw_ratings
    WHERE movieId IN (SELECT movieId FROM movies) AND NOT isnan(rating)
    GROUP BY movieId HAVING count(*) > 10
),
likes AS (
    SELECT DISTINCT userId, movieId FROM raw_ratings
    WHERE rating > 4 AND NOT isnan(rating) AND movieId IN (SELECT movieId FROM gold)
),
totals AS (SELECT movieId, count(*) AS n FROM likes GROUP BY movieId),
common AS (
    SELECT x.movieId AS a, y.movieId AS b, count(*) AS num_common
    FROM likes x JOIN likes y ON x.userId = y.userId AND x.movieId <> y.movieId
    GROUP BY ALL
)
SELECT a AS movieId,
       CAST(row_number() OVER (PARTITION BY a ORDER BY num_common / (s.n + t.n - num_common) DESC, b) AS INTEGER) AS rank,
       b AS similar_movieId, num_common, num_common / (s.n + t.n - num_common) AS similarity
FROM common JOIN totals s ON s.movieId = a JOIN totals t ON t.movieId = b
QUALIFY rank <= 10
