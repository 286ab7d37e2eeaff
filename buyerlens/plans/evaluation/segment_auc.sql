-- Each run's test ROC area within every age range and gender.
WITH used AS (
    SELECT * FROM past_predictions
    WHERE split = 'test' AND label IN (0, 1) AND probability BETWEEN 0 AND 1
        AND NOT isnan(probability)
),
steps AS (
    SELECT category, run_day, feature, segment, probability,
        count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM used, (VALUES ('age_range', age_range), ('gender', gender)) AS s(feature, segment)
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(p) OVER downward AS tp, sum(n) OVER downward AS fp,
        sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n
    FROM steps
    WINDOW whole AS (PARTITION BY category, run_day, feature, segment),
        downward AS (whole ORDER BY probability DESC)
)
SELECT category, run_day, feature, segment,
    sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
    sum(p * (all_n - fp + n / 2)) / nullif(sum(p) * sum(n), 0) AS roc_auc,
    sum(probability * (p + n)) / sum(p + n) AS mean_probability
FROM curve
GROUP BY ALL
