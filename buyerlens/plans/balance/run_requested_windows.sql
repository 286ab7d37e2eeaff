-- Each request's status, window size and sampling fraction.
WITH day_rows AS (
    SELECT category, grass_date, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2),
            ('category3', label_category3), ('category4', label_category4)
    ) AS l(category, label)
    WHERE grass_region = 'TW'
),
requests AS (
    SELECT DISTINCT request_id,
        unnest(coalesce(production_list, ['category1', 'category2'])) AS category,
        try_cast(regexp_extract(
            coalesce(starting_day, '2020-10-31'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
        ) AS DATE) AS last_day,
        coalesce(rolling_days, 10) AS n_days, coalesce(np_ratio, 2) AS wanted
    FROM run_requests
),
counts AS (
    SELECT q.*, count(DISTINCT grass_date)::INT AS days,
        count(DISTINCT (user_id, age_range, gender)) FILTER (label = 1) AS p,
        count(DISTINCT (user_id, age_range, gender)) FILTER (label = 0) AS n
    FROM requests AS q
    LEFT JOIN day_rows AS r ON r.category = q.category
        AND grass_date <= last_day AND last_day - grass_date < n_days
    WHERE q.category IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, category,
    CASE WHEN (year(last_day) > 0 AND n_days >= 1 AND isfinite(wanted) AND wanted > 0) IS NOT TRUE
            THEN 'bad_arguments'
        WHEN category NOT IN ('category1', 'category2', 'category3', 'category4')
            THEN 'unknown_category'
        WHEN days = 0 THEN 'no_data'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN days END AS days_loaded,
    CASE WHEN status = 'ok' THEN p END AS positives,
    CASE WHEN status = 'ok' THEN n END AS negatives,
    CASE WHEN status <> 'ok' THEN NULL WHEN n > 0 THEN least(1, wanted * p / n)
        WHEN p > 0 THEN 1 ELSE 0 END AS fraction
FROM counts
