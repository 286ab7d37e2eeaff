-- The window's distinct examples with the day each was last seen.
WITH examples AS (
    SELECT category, user_id, grass_date, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
        AND label IN (0, 1)
)
SELECT category, user_id, label, age_range, gender, max(grass_date) AS last_seen
FROM examples
GROUP BY ALL
