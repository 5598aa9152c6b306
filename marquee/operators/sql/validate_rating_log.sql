-- Rows of the rating log that cannot be used, with the reasons.
-- Tables: raw_movies, raw_ratings.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH movies AS (
    SELECT CAST(regexp_extract(movieId, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS movieId,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([0-9]{4}\)\n?$', ''),
                          '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           CAST(nullif(regexp_extract(coalesce(title, ''), '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
           string_split(coalesce(genres, ''), '|') AS genres
    FROM raw_movies
),
counted AS (
    SELECT userId, movieId, rating, timestamp,
           row_number() OVER (PARTITION BY userId, movieId, rating, timestamp) AS copy
    FROM raw_ratings
),
checked AS (
    SELECT userId, movieId, rating, timestamp, list_filter([
               CASE WHEN movieId IS NULL THEN 'no_movie' END,
               CASE WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie' END,
               CASE WHEN rating IS NULL OR isnan(rating) THEN 'no_rating' END,
               CASE WHEN NOT isnan(rating) AND NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
                    THEN 'off_scale' END,
               CASE WHEN copy > 1 THEN 'repeated' END], lambda r: r IS NOT NULL) AS reasons
    FROM counted
)
SELECT userId, movieId, rating, timestamp, reasons FROM checked WHERE len(reasons) > 0
