-- The next day's profiles, one-hot encoded and imputed by the window.
WITH profiles AS (
    SELECT user_id, grass_date,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender,
        tenure_months, visits_30d, CASE WHEN isfinite(spend_30d) THEN spend_30d END AS spend_30d
    FROM profile_snapshots
    WHERE grass_region = 'TW'
),
learned AS (
    SELECT coalesce(list_sort(list(DISTINCT age_range)), []) AS ages,
        coalesce(list_sort(list(DISTINCT gender)), []) AS genders,
        avg(tenure_months) AS tenure, avg(visits_30d) AS visits,
        avg(spend_30d / 2 ** 64) * 2 ** 64 AS spend
    FROM profiles
    WHERE grass_date BETWEEN '2020-10-22' AND '2020-10-31'
)
SELECT user_id, flatten([
    [(age = age_range)::DOUBLE FOR age IN ages], [(NOT list_contains(ages, age_range))::DOUBLE],
    [(word = gender)::DOUBLE FOR word IN genders], [(NOT list_contains(genders, gender))::DOUBLE],
    [coalesce(tenure_months, tenure, 0), coalesce(visits_30d, visits, 0)],
    [coalesce(spend_30d, spend, 0)]
]) AS features
FROM profiles, learned
WHERE grass_date = '2020-11-01'
