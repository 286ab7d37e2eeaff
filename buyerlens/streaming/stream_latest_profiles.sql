-- Each user's newest profile per region.
WITH profiles AS (
    SELECT grass_region, user_id, grass_date, loaded_at,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender,
        tenure_months, visits_30d
    FROM profile_snapshots
    WHERE user_id IS NOT NULL
)
SELECT * FROM profiles
QUALIFY row_number() OVER (
    PARTITION BY grass_region, user_id
    ORDER BY grass_date DESC, loaded_at DESC, age_range DESC, gender DESC,
        tenure_months DESC NULLS LAST, visits_30d DESC NULLS LAST
) = 1
