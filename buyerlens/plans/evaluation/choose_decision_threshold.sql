-- Test confusion counts under the default and the best validation F1 threshold.
WITH used AS (
    SELECT * FROM past_predictions
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
),
steps AS (
    SELECT category, run_day, probability,
        count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM used
    WHERE split = 'validation'
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(p) OVER downward AS tp, sum(n) OVER downward AS fp,
        sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n
    FROM steps
    WINDOW whole AS (PARTITION BY category, run_day),
        downward AS (whole ORDER BY probability DESC)
),
best AS (
    SELECT category, run_day, probability AS best
    FROM curve
    WHERE all_p > 0
    QUALIFY row_number() OVER (
        PARTITION BY category, run_day
        ORDER BY 2 * tp / (2 * tp + fp + (all_p - tp)) DESC, probability DESC
    ) = 1
),
calls AS (
    SELECT category, run_day, rule, threshold, label,
        probability > threshold OR (rule = 'best_f1' AND probability = threshold) AS picked
    FROM best
    JOIN (VALUES ('default', 0.5), ('best_f1', best)) AS r(rule, threshold) ON true
    LEFT JOIN (SELECT * FROM used WHERE split = 'test') USING (category, run_day)
),
counts AS (
    SELECT category, run_day, rule, threshold,
        count(*) FILTER (picked AND label = 1) AS tp,
        count(*) FILTER (picked AND label = 0) AS fp,
        count(*) FILTER (NOT picked AND label = 1) AS fn,
        count(*) FILTER (NOT picked AND label = 0) AS tn
    FROM calls
    GROUP BY ALL
)
SELECT *, 2 * tp / nullif(2 * tp + fp + fn, 0) AS test_f1 FROM counts
