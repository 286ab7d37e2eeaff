-- Users with a profile and users with a score, per category and day of service.
WITH profiles AS (
    SELECT category, grass_date AS score_day, user_id, bool_or(label = 1) AS bought
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2),
            ('category3', label_category3)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND user_id IS NOT NULL
        AND grass_date >= (SELECT min(score_day) FROM served_scores)
    GROUP BY ALL
),
scores AS (
    SELECT DISTINCT category, score_day, user_id
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
        AND category IN ('category1', 'category2', 'category3')
)
SELECT category, score_day, count(p.user_id) AS n_users,
    count(*) FILTER (s.user_id IS NULL) AS unscored,
    count(*) FILTER (s.user_id IS NULL AND bought) AS unscored_buyers,
    count(*) FILTER (p.user_id IS NULL) AS without_profile,
    (n_users - unscored) / nullif(n_users, 0) AS coverage
FROM profiles AS p FULL JOIN scores AS s USING (category, score_day, user_id)
GROUP BY category, score_day
