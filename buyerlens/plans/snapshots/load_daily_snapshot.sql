-- One day's rows with a text label read as an integer.
SELECT user_id,
    try_cast(regexp_extract(label_category5, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT)
        AS label,
    coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
FROM profile_snapshots
WHERE grass_region = 'TW' AND grass_date = '2020-10-31'
