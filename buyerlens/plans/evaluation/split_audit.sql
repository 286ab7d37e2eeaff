-- Class balance, mixed users and leaked users per run and split.
WITH used AS (
    SELECT * FROM past_predictions WHERE label IN (0, 1)
),
flagged AS (
    SELECT *,
        count(DISTINCT label) OVER (PARTITION BY category, run_day, split, user_id) = 2 AS mixed,
        split <> 'train' AND EXISTS (
            SELECT 1 FROM used AS t
            WHERE t.split = 'train' AND t.category = u.category AND t.run_day = u.run_day
                AND t.user_id = u.user_id
        ) AS leaked
    FROM used AS u
)
SELECT category, run_day, split,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    sum(1 - label) / nullif(sum(label), 0) AS np_ratio, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (mixed) AS mixed_users,
    count(DISTINCT user_id) FILTER (leaked) AS leaked_users, count(*) FILTER (leaked) AS leaked_rows
FROM flagged
GROUP BY ALL
