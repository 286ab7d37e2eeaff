-- Each day's mean score under its own model and under that of the day before.
WITH RECURSIVE profiles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, grass_date,
        coalesce(age_range, 'unknown') AS age, coalesce(gender, 'unknown') AS sex,
        coalesce(tenure_months, 0) AS tenure, coalesce(visits_30d, 0) AS visits,
        CASE WHEN NOT isnan(spend_30d) THEN spend_30d ELSE 0 END AS spend
    FROM profile_snapshots
    WHERE grass_region = 'TW'
),
serving AS (
    SELECT grass_date, category, max((model_day, saved_at, model_id))[3] AS model_id
    FROM (SELECT DISTINCT grass_date FROM profiles) JOIN saved_models ON model_day < grass_date
    GROUP BY ALL
),
moves AS MATERIALIZED (
    SELECT now.category, now.grass_date, earlier.grass_date AS previous_day,
        earlier.model_id AS previous_model_id, now.model_id
    FROM serving AS now
    ASOF JOIN serving AS earlier
        ON now.category = earlier.category AND now.grass_date > earlier.grass_date
),
needed AS (
    SELECT grass_date, model_id FROM serving UNION SELECT grass_date, previous_model_id FROM moves
),
walk AS (
    SELECT row_no, model_id, tree_no, p AS profile, n AS node, tree_weight * prediction AS gain
    FROM profiles AS p JOIN needed USING (grass_date) JOIN model_nodes AS n USING (model_id)
    WHERE node_no = 0
    UNION ALL
    SELECT row_no, w.model_id, w.tree_no, profile, child,
        child.tree_weight * child.prediction - node.tree_weight * node.prediction
    FROM walk AS w
    JOIN model_nodes AS child ON child.model_id = w.model_id AND child.tree_no = w.tree_no
        AND child.node_no > node.node_no AND child.node_no = if(
            CASE node.feature
                WHEN 'age_range' THEN list_contains(node.left_values, profile.age)
                WHEN 'gender' THEN list_contains(node.left_values, profile.sex)
                WHEN 'tenure_months' THEN profile.tenure <= node.threshold
                WHEN 'visits_30d' THEN profile.visits <= node.threshold
                WHEN 'spend_30d' THEN profile.spend <= node.threshold
            END, node.left_no, node.right_no
        )
),
means AS (
    SELECT grass_date, model_id, avg(1 / (1 + exp(-2 * coalesce(margin, 0)))) AS mean
    FROM profiles JOIN needed USING (grass_date)
    LEFT JOIN (SELECT row_no, model_id, sum(gain) AS margin FROM walk GROUP BY ALL)
        USING (row_no, model_id)
    GROUP BY ALL
)
SELECT m.*, a.mean AS mean_before, b.mean AS mean_same_model, c.mean AS mean_after
FROM moves AS m
JOIN means AS a ON a.grass_date = m.previous_day AND a.model_id = m.previous_model_id
JOIN means AS b ON b.grass_date = m.grass_date AND b.model_id = m.previous_model_id
JOIN means AS c ON c.grass_date = m.grass_date AND c.model_id = m.model_id
