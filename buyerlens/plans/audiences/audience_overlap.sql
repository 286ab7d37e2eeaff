-- Sizes, shared users and Jaccard index per day and pair of audiences.
WITH kept AS (
    SELECT category, score_day, user_id, probability
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
),
audiences AS (
    SELECT category, score_day, coalesce(list(user_id) FILTER (probability > 0.5), []) AS users
    FROM kept
    GROUP BY ALL
)
SELECT a.score_day, a.category AS category_a, b.category AS category_b,
    len(a.users) AS size_a, len(b.users) AS size_b,
    len(list_intersect(a.users, b.users)) AS n_shared,
    n_shared / nullif(size_a + size_b - n_shared, 0) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.score_day = b.score_day AND a.category < b.category
