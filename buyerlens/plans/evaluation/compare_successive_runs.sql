-- Each run's test ROC area and DeLong error against the previous run's.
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
),
placements AS (
    SELECT category, run_day, label,
        CASE WHEN label = 1 THEN (all_n - fp + n / 2) / all_n ELSE (tp - p / 2) / all_p END AS place
    FROM used JOIN curve USING (category, run_day, probability)
    WHERE all_p >= 2 AND all_n >= 2
),
runs AS (
    SELECT category, run_day, avg(place) FILTER (label = 1) AS roc_auc, sqrt(
        var_samp(place) FILTER (label = 1) / sum(label)
        + var_samp(place) FILTER (label = 0) / sum(1 - label)
    ) AS std_error
    FROM placements
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(run_day) OVER history AS previous_day,
        roc_auc - lag(roc_auc) OVER history AS change,
        1.96 * sqrt(std_error ** 2 + lag(std_error) OVER history ** 2) AS noise
    FROM runs
    WINDOW history AS (PARTITION BY category ORDER BY run_day)
)
SELECT * EXCLUDE (change, noise),
    CASE WHEN previous_day IS NULL THEN 'first' WHEN change > noise THEN 'better'
        WHEN change < -noise THEN 'worse' ELSE 'same' END AS verdict
FROM changes
