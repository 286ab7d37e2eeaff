-- Observed, raw and corrected test rates per run and probability bin.
WITH used AS (
    SELECT * FROM past_predictions
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
),
odds AS (
    SELECT category, run_day, split, sum(label) / sum(1 - label) AS odds
    FROM used
    GROUP BY ALL
    HAVING count(DISTINCT label) = 2
),
factors AS (
    SELECT category, run_day, test.odds / train.odds AS odds_factor
    FROM odds AS test JOIN odds AS train USING (category, run_day)
    WHERE test.split = 'test' AND train.split = 'train'
)
SELECT category, run_day, least(9, floor(10 * probability))::INT AS bin, odds_factor,
    count(*) AS n_rows, avg(label) AS observed_rate, avg(probability) AS mean_probability,
    avg(odds_factor * probability / (odds_factor * probability + 1 - probability)) AS mean_corrected
FROM used JOIN factors USING (category, run_day)
WHERE split = 'test'
GROUP BY ALL
