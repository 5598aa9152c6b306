-- Requests per endpoint and outcome status.
-- Tables: raw_movies, raw_ratings, query_requests.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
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
cands AS (
    SELECT movieId, title, year, genre, lower(genre) AS genre_key FROM entries
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre_key
                   ORDER BY year DESC NULLS LAST, movieId, title, genre) AS INTEGER) AS rank
    FROM cands
),
match_counts AS (
    SELECT genre_key, count(*) AS matches FROM cands GROUP BY genre_key
),
top_requests AS (
    SELECT request_id, genre,
           CASE WHEN top_n IS NULL THEN 10
                WHEN regexp_full_match(top_n, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
                THEN CAST(regexp_extract(top_n, '^[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS HUGEINT) END AS n
    FROM query_requests WHERE endpoint = 'top_by_genre'
),
top_status AS (
    SELECT r.request_id, lower(r.genre) AS genre_key,
           CASE WHEN r.n IS NULL OR r.genre IS NULL OR r.genre = '' THEN 'invalid'
                WHEN (SELECT count(*) FROM movies) = 0 THEN 'no_data'
                WHEN coalesce(c.matches, 0) = 0 THEN 'no_match'
                ELSE 'ok' END AS status,
           CASE WHEN r.n >= 0 THEN least(r.n, coalesce(c.matches, 0))
                ELSE greatest(coalesce(c.matches, 0) + r.n, 0) END AS keep
    FROM top_requests r LEFT JOIN match_counts c
      ON c.genre_key = lower(r.genre) AND NOT (r.n IS NULL OR r.genre IS NULL OR r.genre = '')
),
top_answers AS (
    SELECT s.request_id, s.status, k.rank, k.movieId, k.title, k.year, k.genre
    FROM top_status s JOIN ranked k ON k.genre_key = s.genre_key AND k.rank <= s.keep
    WHERE s.status = 'ok'
    UNION ALL
    SELECT request_id, status, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
           CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
    FROM top_status WHERE status <> 'ok' OR keep = 0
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
),
pool AS (
    SELECT * FROM gold WHERE average_rating > 4.0 AND num_ratings > 50
),
pool_keys AS (
    SELECT lower(genre) AS genre_key, count(*) AS num_candidates
    FROM (SELECT unnest(genres) AS genre FROM pool)
    WHERE lower(genre) <> ''
    GROUP BY 1
    UNION ALL
    SELECT NULL, count(*) FROM pool
),
rec_status AS (
    SELECT r.request_id,
           CASE WHEN coalesce(k.num_candidates, 0) > 0 THEN 'ok' ELSE 'no_match' END AS status
    FROM query_requests r
    LEFT JOIN pool_keys k
      ON k.genre_key IS NOT DISTINCT FROM (CASE WHEN r.genre IS NULL OR r.genre = '' THEN NULL
                                               ELSE lower(r.genre) END)
    WHERE r.endpoint = 'recommend'
)
SELECT 'top_by_genre' AS endpoint, status, CAST(count(*) AS BIGINT) AS num_requests FROM top_status GROUP BY status
UNION ALL
SELECT 'recommend', status, CAST(count(*) AS BIGINT) FROM rec_status GROUP BY status
