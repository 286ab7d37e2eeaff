-- The window's positive rate by age range and gender, with subtotals.
WITH examples AS (
    SELECT DISTINCT category, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
        AND label IN (0, 1)
),
segments AS (
    SELECT category, age_range, gender, count(*) AS n_examples,
        count(*) FILTER (label = 1) AS positives, avg(label) AS positive_rate
    FROM examples
    GROUP BY category, CUBE (age_range, gender)
)
SELECT segments.*, positive_rate / nullif(overall, 0) AS lift
FROM segments
JOIN (SELECT category, avg(label) AS overall FROM examples GROUP BY ALL) USING (category)
