-- Positives per negative on two starting days, with a status.
WITH day_rows AS (
    SELECT category, grass_date AS starting_day, label
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2),
            ('category3', label_category3), ('category4', label_category4)
    ) AS l(category, label)
    WHERE grass_region = 'TW'
),
counts AS (
    SELECT starting_day, category, count(day_rows.category) AS n_rows,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM (VALUES (DATE '2020-10-31'), (DATE '2020-10-25')) AS d(starting_day)
    JOIN (SELECT 'category' || unnest([1, 2, 3, 4, 9]) AS category) ON true
    LEFT JOIN day_rows USING (starting_day, category)
    GROUP BY ALL
)
SELECT starting_day, category, positives, negatives,
    CASE WHEN negatives > 0 THEN positives / negatives
        WHEN positives > 0 THEN 'inf'::DOUBLE ELSE 0 END AS pn_ratio,
    CASE WHEN category = 'category9' THEN 'error' WHEN n_rows = 0 THEN 'no_data' ELSE 'ok' END
        AS status
FROM counts
