-- Exact ROC and precision-recall areas per run and split.
WITH used AS (
    SELECT * FROM past_predictions
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
),
steps AS (
    SELECT category, run_day, split, probability,
        count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM used
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(p) OVER downward AS tp, sum(n) OVER downward AS fp,
        sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n
    FROM steps
    WINDOW whole AS (PARTITION BY category, run_day, split),
        downward AS (whole ORDER BY probability DESC)
),
points AS (
    SELECT *, tp / (tp + fp) AS here,
        lag(tp / (tp + fp)) OVER (PARTITION BY category, run_day, split ORDER BY probability DESC)
            AS previous
    FROM curve
),
areas AS (
    SELECT category, run_day, split, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
        coalesce(sum(p * (all_n - fp + n / 2)) / nullif(sum(p) * sum(n), 0), sign(sum(p)))
            AS roc_auc,
        coalesce(sum(p * (coalesce(previous, here) + here) / 2) / nullif(sum(p), 0), 0) AS pr_auc
    FROM points
    GROUP BY ALL
)
SELECT category, run_day, split,
    coalesce(areas.positives, 0) AS positives, coalesce(areas.negatives, 0) AS negatives,
    n_rows - coalesce(areas.positives + areas.negatives, 0) AS skipped, roc_auc, pr_auc
FROM (SELECT category, run_day, split, count(*) AS n_rows FROM past_predictions GROUP BY ALL)
LEFT JOIN areas USING (category, run_day, split)
