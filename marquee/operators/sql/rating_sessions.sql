-- Each user's ratings in sessions: at most a day lies between one rating and the next.
-- Table: raw_ratings.
WITH marked AS (
    SELECT userId, movieId, timestamp AS moment,
           coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 86400, true) AS begins
    FROM raw_ratings
),
numbered AS (
    SELECT userId, movieId, moment,
           sum(CAST(begins AS INTEGER)) OVER (PARTITION BY userId ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT userId, make_timestamp(min(moment) * 1000000) AS started_at, make_timestamp(max(moment) * 1000000) AS ended_at,
       count(*) AS num_ratings, count(DISTINCT movieId) AS num_movies
FROM numbered
GROUP BY userId, session
