-- ROC area and Brier score of the served scores per category and day.
WITH kept AS (
    SELECT category, score_day, user_id, probability
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
),
outcomes AS (
    SELECT category, grass_date AS score_day, user_id, max(label) AS label
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2),
            ('category3', label_category3)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND label IN (0, 1)
    GROUP BY ALL
),
judged AS (
    SELECT * FROM kept LEFT JOIN outcomes USING (category, score_day, user_id)
    WHERE category IN ('category1', 'category2', 'category3')
),
steps AS (
    SELECT category, score_day, probability,
        count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM judged
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(p) OVER downward AS tp, sum(n) OVER downward AS fp,
        sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n
    FROM steps
    WINDOW whole AS (PARTITION BY category, score_day),
        downward AS (whole ORDER BY probability DESC)
),
areas AS (
    SELECT category, score_day,
        sum(p * (all_n - fp + n / 2)) / nullif(sum(p) * sum(n), 0) AS roc_auc
    FROM curve
    GROUP BY ALL
)
SELECT category, score_day, count(*) AS n_scored,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    roc_auc, avg((probability - label) ** 2) AS brier
FROM judged JOIN areas USING (category, score_day)
GROUP BY ALL
