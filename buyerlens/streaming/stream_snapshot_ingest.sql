-- Every snapshot row and category with a usable label.
SELECT category, grass_region, grass_date, user_id, label,
    coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
FROM profile_snapshots, (
    VALUES ('category1', label_category1), ('category2', label_category2)
) AS l(category, label)
WHERE label IN (0, 1)
