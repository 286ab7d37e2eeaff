-- The size of each region's each day.
SELECT grass_region, grass_date, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    max(loaded_at) AS last_loaded_at
FROM profile_snapshots
GROUP BY ALL
