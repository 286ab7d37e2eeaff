-- The positives' share of all rows per region, day and category.
WITH day_rows AS (
    SELECT category, grass_region, grass_date, label
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2),
            ('category3', label_category3), ('category4', label_category4)
    ) AS l(category, label)
)
SELECT grass_region, grass_date, category, count(*) AS n_rows,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 1) / count(*) AS positive_share
FROM day_rows
GROUP BY ALL
