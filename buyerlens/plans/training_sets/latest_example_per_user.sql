-- Each user's newest example of the window.
WITH examples AS (
    SELECT category, user_id, grass_date, loaded_at, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
        AND label IN (0, 1) AND user_id IS NOT NULL
)
SELECT * EXCLUDE (loaded_at),
    count(DISTINCT label) OVER (PARTITION BY category, user_id) = 2 AS had_both_labels
FROM examples
QUALIFY row_number() OVER (
    PARTITION BY category, user_id
    ORDER BY grass_date DESC, loaded_at DESC, label DESC, age_range DESC, gender DESC
) = 1
