-- Each unbroken stay of a catalog movie in the recommendation pool.
-- Tables: raw_movies, raw_ratings.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH movies AS (
    SELECT DISTINCT CAST(regexp_extract(movieId, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS movieId
    FROM raw_movies
),
totals AS (
    SELECT DISTINCT movieId, timestamp AS moment,
           sum(rating) OVER until_then AS total, count(*) OVER until_then AS num_ratings
    FROM raw_ratings
    WHERE movieId IN (SELECT movieId FROM movies) AND rating IS NOT NULL AND NOT isnan(rating)
    WINDOW until_then AS (PARTITION BY movieId ORDER BY timestamp RANGE UNBOUNDED PRECEDING)
),
states AS (
    SELECT *, round_even(total / num_ratings * 100, 0) / 100 > 4.0 AND num_ratings > 50 AS inside
    FROM totals
),
changes AS (
    SELECT * FROM states
    QUALIFY inside <> coalesce(lag(inside) OVER (PARTITION BY movieId ORDER BY moment), false)
),
stays AS (
    SELECT *, lead(moment) OVER (PARTITION BY movieId ORDER BY moment) AS next_change FROM changes
)
SELECT movieId, make_timestamp(moment * 1000000) AS entered_at, make_timestamp(next_change * 1000000) AS left_at, num_ratings
FROM stays
WHERE inside
