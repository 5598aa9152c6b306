-- Number of gold rows.
-- Tables: raw_movies, raw_ratings.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH movies AS (
    SELECT CAST(regexp_extract(movieId, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS movieId,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([0-9]{4}\)\n?$', ''),
                          '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           CAST(nullif(regexp_extract(coalesce(title, ''), '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
           string_split(coalesce(genres, ''), '|') AS genres
    FROM raw_movies
),
summary AS (
    SELECT movieId,
           avg(CASE WHEN NOT isnan(rating) THEN rating END) AS average_rating,
           CAST(count(CASE WHEN NOT isnan(rating) THEN rating END) AS BIGINT) AS num_ratings
    FROM raw_ratings
    WHERE movieId IS NOT NULL
    GROUP BY movieId
),
gold AS (
    SELECT m.movieId, m.title, m.year, m.genres,
           round_even(s.average_rating * 100, 0) / 100 AS average_rating, s.num_ratings
    FROM movies m JOIN summary s ON m.movieId = s.movieId
    WHERE s.num_ratings > 10
)
SELECT CAST(count(*) AS BIGINT) AS num_rows FROM gold
