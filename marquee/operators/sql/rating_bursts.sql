-- Consecutive weeks in which at least five users rated a movie, and over three times the mean of the 52 weeks before.
-- Table: raw_ratings.
WITH counted AS (
    SELECT movieId, userId, rating, (timestamp // 86400 + 3) // 7 AS week
    FROM raw_ratings
    WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
),
weeks AS (
    SELECT movieId, week, count(DISTINCT userId) AS num_users FROM counted GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(num_users) OVER (PARTITION BY movieId ORDER BY week RANGE BETWEEN 52 PRECEDING AND 1 PRECEDING), 0) AS before
    FROM weeks
),
busy AS (
    SELECT movieId, week, week - row_number() OVER (PARTITION BY movieId ORDER BY week) AS run
    FROM compared
    WHERE num_users >= 5 AND num_users > 3 * before / 52
)
SELECT movieId, DATE '1969-12-29' + CAST(min(week) * 7 AS INTEGER) AS first_week,
       DATE '1969-12-29' + CAST(max(week) * 7 AS INTEGER) AS last_week,
       count(DISTINCT userId) AS num_users, avg(rating) AS average_rating
FROM busy JOIN counted USING (movieId, week)
GROUP BY movieId, run
