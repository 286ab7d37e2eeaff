-- Each user's latest two scores per category, and the movement between them.
WITH kept AS (
    SELECT category, score_day, user_id, probability
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
),
latest AS (
    SELECT category, user_id, score_day, probability,
        lead(probability) OVER newest_first AS previous_probability
    FROM kept
    WINDOW newest_first AS (PARTITION BY category, user_id ORDER BY score_day DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT *,
    CASE WHEN probability > 0.5 AND previous_probability > 0.5 THEN 'stayed_in'
        WHEN probability > 0.5 THEN 'entered'
        WHEN previous_probability > 0.5 THEN 'left'
        ELSE 'stayed_out' END AS movement
FROM latest
