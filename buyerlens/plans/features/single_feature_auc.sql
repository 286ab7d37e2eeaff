-- How well each numeric feature alone ranks the window's examples, by the rank-sum formula.
WITH examples AS (
    SELECT DISTINCT category, user_id, label, coalesce(age_range, 'unknown') AS age_range,
        coalesce(gender, 'unknown') AS gender, tenure_months, visits_30d, spend_30d
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
        AND label IN (0, 1)
),
ranked AS (
    SELECT category, feature, label, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM examples, (
        VALUES ('tenure_months', tenure_months), ('visits_30d', visits_30d),
            ('spend_30d', CASE WHEN NOT isnan(spend_30d) THEN spend_30d END)
    ) AS f(feature, number)
    WINDOW upward AS (PARTITION BY category, feature ORDER BY coalesce(number, 0))
)
SELECT category, feature,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc
FROM ranked
GROUP BY category, feature
