-- Distinct class counts and the fraction of every sliding ten-day window.
WITH examples AS (
    SELECT DISTINCT category, grass_date + unnest(range(10))::INT AS window_end, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND label IN (0, 1)
),
counts AS (
    SELECT category, window_end,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM examples
    GROUP BY ALL
)
SELECT *, CASE WHEN negatives = 0 THEN 1 ELSE least(1, 2 * positives / negatives) END AS fraction
FROM counts
