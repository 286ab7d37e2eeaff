-- All rows of both snapshot tables.
SELECT user_id, grass_region, grass_date, age_range, gender, tenure_months, visits_30d,
    label_category1, label_category2
FROM profile_snapshots
UNION ALL
SELECT user_id, grass_region, grass_date, age_range, gender, tenure_months, visits_30d,
    label_category1, label_category2
FROM late_snapshots
