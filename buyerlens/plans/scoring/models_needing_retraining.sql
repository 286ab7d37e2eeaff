-- Rows and days that reached each model's window after its last save.
WITH models AS (
    SELECT * FROM saved_models
    QUALIFY row_number() OVER (
        PARTITION BY category, model_day ORDER BY saved_at DESC, model_id DESC
    ) = 1
),
arrivals AS (
    SELECT * FROM profile_snapshots UNION ALL BY NAME SELECT * FROM late_snapshots
),
counts AS (
    SELECT category, model_day, model_id,
        count(*) FILTER (loaded_at <= saved_at) AS rows_before,
        count(*) FILTER (loaded_at > saved_at) AS rows_after,
        (
            count(DISTINCT grass_date) - count(DISTINCT grass_date) FILTER (loaded_at <= saved_at)
        )::INT AS new_days
    FROM models
    LEFT JOIN arrivals ON grass_region = 'TW' AND grass_date BETWEEN model_day - 9 AND model_day
    GROUP BY ALL
)
SELECT *, new_days > 0 OR 100 * rows_after > rows_before AS retrain FROM counts
