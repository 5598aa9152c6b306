-- The ten most frequent genre tokens (exact counts are within any error bound).
-- Tables: raw_movies.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH movies AS (
    SELECT CAST(regexp_extract(movieId, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS movieId,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([0-9]{4}\)\n?$', ''),
                          '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           CAST(nullif(regexp_extract(coalesce(title, ''), '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
           string_split(coalesce(genres, ''), '|') AS genres
    FROM raw_movies
),
entries AS (
    SELECT movieId, title, year, unnest(genres) AS genre,
           CAST(unnest(range(len(genres))) AS INTEGER) AS pos
    FROM movies
),
counts AS (
    SELECT genre, CAST(count(*) AS BIGINT) AS num_movies FROM entries GROUP BY genre
),
top10 AS (
    SELECT genre, num_movies,
           CAST(row_number() OVER (ORDER BY num_movies DESC, genre) AS INTEGER) AS rank
    FROM counts
    QUALIFY rank <= 10
)
SELECT genre, num_movies, rank FROM top10
