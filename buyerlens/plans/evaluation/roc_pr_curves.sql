-- Each run's test curves, one point per distinct probability.
WITH used AS (
    SELECT * FROM past_predictions
    WHERE split = 'test' AND label IN (0, 1) AND probability BETWEEN 0 AND 1
        AND NOT isnan(probability)
),
steps AS (
    SELECT category, run_day, probability,
        count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM used
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(p) OVER downward AS tp, sum(n) OVER downward AS fp,
        sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n
    FROM steps
    WINDOW whole AS (PARTITION BY category, run_day),
        downward AS (whole ORDER BY probability DESC)
)
SELECT category, run_day, probability AS threshold,
    tp::BIGINT AS true_positives, fp::BIGINT AS false_positives, tp / nullif(all_p, 0) AS recall,
    fp / nullif(all_n, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM curve
