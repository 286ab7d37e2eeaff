-- Rows per region, day and verdict.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY s) AS copy_no FROM profile_snapshots AS s
)
SELECT grass_region, grass_date,
    CASE WHEN user_id IS NULL THEN 'no_user'
        WHEN (label_category1 IN (0, 1) AND label_category2 IN (0, 1)) IS NOT TRUE THEN 'bad_label'
        WHEN copy_no = 1 THEN 'clean'
        ELSE 'repeat' END AS verdict,
    count(*) AS n_rows
FROM numbered
GROUP BY ALL
