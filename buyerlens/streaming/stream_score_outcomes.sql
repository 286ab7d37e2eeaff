-- Confusion counts over users with both a served score and a label.
WITH picks AS (
    SELECT category, score_day, user_id, bool_or(probability > 0.5) AS picked
    FROM served_scores
    WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    GROUP BY ALL
),
purchases AS (
    SELECT category, grass_date AS score_day, user_id, bool_or(label = 1) AS bought
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND label IN (0, 1)
    GROUP BY ALL
)
SELECT category, score_day,
    count(*) FILTER (picked AND bought) AS tp,
    count(*) FILTER (picked AND NOT bought) AS fp,
    count(*) FILTER (NOT picked AND bought) AS fn,
    count(*) FILTER (NOT picked AND NOT bought) AS tn
FROM picks JOIN purchases USING (category, score_day, user_id)
GROUP BY ALL
