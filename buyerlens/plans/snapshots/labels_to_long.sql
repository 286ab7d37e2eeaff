-- One integer label per snapshot row and category.
SELECT user_id, grass_region, grass_date, 'category' || unnest(range(1, 8)) AS category, unnest([
    label_category1, label_category2, label_category3, label_category4,
    try_cast(regexp_extract(label_category5, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT),
    try_cast(trunc(label_category6) AS INT),
    label_category7::INT
]) AS label
FROM profile_snapshots
