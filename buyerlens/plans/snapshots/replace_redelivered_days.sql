-- Each day of the store after its highest delivery has replaced it.
WITH versions AS (
    SELECT * FROM late_snapshots UNION ALL BY NAME SELECT * FROM profile_snapshots
),
store AS (
    SELECT * FROM versions
    QUALIFY rank() OVER (
        PARTITION BY grass_region, grass_date ORDER BY delivery_no DESC NULLS LAST
    ) = 1
)
SELECT grass_region, grass_date, delivery_no, count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    count(*) FILTER (label_category1 = 1) AS positives1,
    count(*) FILTER (label_category2 = 1) AS positives2
FROM store
GROUP BY ALL
