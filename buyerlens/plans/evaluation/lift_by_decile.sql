-- Lift and captured positives per tenth of each run's ranked test rows.
WITH used AS (
    SELECT * FROM past_predictions
    WHERE split = 'test' AND label IN (0, 1) AND probability BETWEEN 0 AND 1
        AND NOT isnan(probability)
),
ranked AS (
    SELECT *, rank() OVER (run ORDER BY probability DESC) - 1 AS higher,
        count(*) OVER run AS n, nullif(sum(label) OVER run, 0) AS all_p
    FROM used
    WINDOW run AS (PARTITION BY category, run_day)
),
deciles AS (
    SELECT category, run_day, (1 + 10 * higher // n)::INT AS decile, n, all_p, count(*) AS n_rows,
        sum(label)::BIGINT AS positives, min(probability) AS min_probability
    FROM ranked
    GROUP BY ALL
)
SELECT * EXCLUDE (n, all_p), (positives / n_rows) / (all_p / n) AS lift,
    sum(positives) OVER (PARTITION BY category, run_day ORDER BY decile) / all_p AS captured
FROM deciles
