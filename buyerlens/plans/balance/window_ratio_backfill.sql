-- Distinct class counts of the ten days that end on each region's each day.
WITH day_rows AS (
    SELECT category, grass_region, grass_date, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
),
counts AS (
    SELECT w.grass_region, starting_day, category, count(DISTINCT grass_date)::INT AS days_loaded,
        count(DISTINCT (user_id, age_range, gender)) FILTER (label = 1) AS positives,
        count(DISTINCT (user_id, age_range, gender)) FILTER (label = 0) AS negatives
    FROM (SELECT DISTINCT grass_region, grass_date AS starting_day FROM profile_snapshots) AS w
    JOIN day_rows AS r ON r.grass_region = w.grass_region
        AND grass_date BETWEEN starting_day - 9 AND starting_day
    GROUP BY ALL
)
SELECT *,
    CASE WHEN negatives > 0 THEN positives / negatives
        WHEN positives > 0 THEN 'inf'::DOUBLE ELSE 0 END AS pn_ratio
FROM counts
