-- Raw title, cleaned title and release year per catalog row.
-- Tables: raw_movies.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH movies AS (
    SELECT title AS raw_title, CAST(regexp_extract(movieId, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS movieId,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([0-9]{4}\)\n?$', ''),
                          '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           CAST(nullif(regexp_extract(coalesce(title, ''), '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
           string_split(coalesce(genres, ''), '|') AS genres
    FROM raw_movies
)
SELECT raw_title, title, year FROM movies
