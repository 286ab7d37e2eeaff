-- The window's class ratio and fraction under three kinds of deduplication.
WITH window_rows AS (
    SELECT category, grass_date, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2),
            ('category3', label_category3), ('category4', label_category4)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
),
examples AS (
    SELECT 'none' AS dedup, * FROM window_rows
    UNION ALL BY NAME
    SELECT DISTINCT 'per_day' AS dedup, * FROM window_rows
    UNION ALL BY NAME
    SELECT DISTINCT 'window' AS dedup, * EXCLUDE (grass_date) FROM window_rows
),
counts AS (
    SELECT category, dedup,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM (SELECT 'category' || unnest([1, 2, 3, 4]) AS category)
    JOIN (VALUES ('none'), ('per_day'), ('window')) AS d(dedup) ON true
    LEFT JOIN examples USING (category, dedup)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN negatives > 0 THEN positives / negatives
        WHEN positives > 0 THEN 'inf'::DOUBLE ELSE 0 END AS pn_ratio,
    least(1, 2 * pn_ratio) AS fraction, 2 * positives > negatives AS capped
FROM counts
