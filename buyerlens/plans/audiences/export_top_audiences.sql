-- The best-scored tenth of users per category and day.
WITH kept AS (
    SELECT category, score_day, user_id, probability
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
)
SELECT category, score_day, user_id,
    row_number() OVER (scoring ORDER BY probability DESC, user_id) AS audience_rank, probability
FROM kept
WINDOW scoring AS (PARTITION BY category, score_day)
QUALIFY audience_rank <= (count(*) OVER scoring + 9) // 10
