-- Class counts for every day of the daily and the strided window.
WITH day_rows AS (
    SELECT category, grass_date, label
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW'
),
calendar AS (
    SELECT window_kind, category, step::INT AS step_no,
        DATE '2020-10-31' - (step * stride)::INT AS grass_date
    FROM (VALUES ('daily', 1), ('strided', 3)) AS k(window_kind, stride),
        (VALUES ('category1'), ('category2')) AS c(category), range(10) AS s(step)
),
counts AS (
    SELECT calendar.*, count(day_rows.category) AS n_rows,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM calendar LEFT JOIN day_rows USING (category, grass_date)
    GROUP BY ALL
)
SELECT *, n_rows - positives - negatives AS unusable,
    CASE WHEN n_rows = 0 THEN 'missing' ELSE 'loaded' END AS status
FROM counts
