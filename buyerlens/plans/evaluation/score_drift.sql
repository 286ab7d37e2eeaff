-- Each day's served scores against those of the category's previous day with scores.
WITH kept AS (
    SELECT category, score_day, probability, least(9, floor(10 * probability)) AS bin
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
),
days AS (
    SELECT category, score_day, count(*) AS n_users, avg(probability) AS mean_probability,
        count(*) FILTER (probability > 0.5) / count(*) AS audience_share,
        lag(score_day) OVER (PARTITION BY category ORDER BY score_day) AS previous_day
    FROM kept
    GROUP BY category, score_day
),
shares AS (
    SELECT category, score_day, bin_no,
        greatest(count(*) FILTER (bin = bin_no) / count(*), 0.0001) AS share
    FROM kept, range(10) AS bins(bin_no)
    GROUP BY ALL
)
SELECT days.*, (
    SELECT sum((now.share - before.share) * ln(now.share / before.share))
    FROM shares AS now JOIN shares AS before USING (category, bin_no)
    WHERE now.category = days.category AND now.score_day = days.score_day
        AND before.score_day = days.previous_day
) AS psi
FROM days
