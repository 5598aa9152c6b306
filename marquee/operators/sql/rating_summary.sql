-- Unrounded mean and count of counted ratings per movieId.
-- Tables: raw_ratings.  Whitespace below is Unicode White_Space plus U+001C..U+001F.
WITH summary AS (
    SELECT movieId,
           avg(CASE WHEN NOT isnan(rating) THEN rating END) AS average_rating,
           CAST(count(CASE WHEN NOT isnan(rating) THEN rating END) AS BIGINT) AS num_ratings
    FROM raw_ratings
    WHERE movieId IS NOT NULL
    GROUP BY movieId
)
SELECT movieId, average_rating, num_ratings FROM summary
