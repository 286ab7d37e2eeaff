-- How many days after their snapshot day each region's rows were loaded, first and again.
WITH deliveries AS (
    SELECT grass_region, grass_date, loaded_at, NULL AS delivery_no FROM profile_snapshots
    UNION ALL
    SELECT grass_region, grass_date, loaded_at, delivery_no FROM late_snapshots
),
arrivals AS (
    SELECT grass_region, grass_date, (loaded_at::DATE - grass_date)::INT AS delay,
        dense_rank() OVER (
            PARTITION BY grass_region, grass_date ORDER BY delivery_no NULLS FIRST
        ) = 1 AS is_first
    FROM deliveries
),
progress AS (
    SELECT grass_region, days_after, grass_date, count(*) FILTER (is_first) AS total,
        count(*) FILTER (is_first AND delay = days_after) AS arriving,
        count(*) FILTER (is_first AND delay <= days_after) AS arrived,
        count(*) FILTER (NOT is_first AND delay = days_after) AS again
    FROM arrivals
    JOIN (SELECT DISTINCT grass_region, delay AS days_after FROM arrivals) USING (grass_region)
    GROUP BY ALL
)
SELECT grass_region, days_after, sum(arriving)::BIGINT AS n_rows,
    sum(arrived) / sum(total) AS share_arrived, count(*) FILTER (arrived = 0) AS days_absent,
    count(*) FILTER (arrived < total) AS days_incomplete,
    sum(again)::BIGINT AS rows_redelivered, count(*) FILTER (again > 0) AS days_redelivered
FROM progress
GROUP BY ALL
