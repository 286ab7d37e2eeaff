-- Each day's class ratio over the rows that came in time.
WITH day_rows AS (
    SELECT category, grass_region, grass_date, label, loaded_at::DATE - grass_date > 3 AS is_late
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
),
counts AS (
    SELECT grass_region, grass_date, category,
        count(*) FILTER (label = 1 AND NOT is_late) AS positives,
        count(*) FILTER (label = 0 AND NOT is_late) AS negatives,
        count(*) FILTER (is_late) AS late_rows
    FROM day_rows
    GROUP BY ALL
)
SELECT *,
    CASE WHEN negatives > 0 THEN positives / negatives
        WHEN positives > 0 THEN 'inf'::DOUBLE ELSE 0 END AS pn_ratio
FROM counts
