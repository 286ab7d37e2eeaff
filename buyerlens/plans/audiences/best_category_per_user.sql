-- The category in which each user stands highest, per day.
WITH kept AS (
    SELECT category, score_day, user_id, probability
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
),
standings AS (
    SELECT *, cume_dist() OVER (PARTITION BY category, score_day ORDER BY probability) AS standing
    FROM kept
)
SELECT score_day, user_id, category, standing, probability,
    (count(*) OVER user_day)::INT AS n_categories
FROM standings
WINDOW user_day AS (PARTITION BY score_day, user_id)
QUALIFY row_number() OVER (user_day ORDER BY standing DESC, category) = 1
