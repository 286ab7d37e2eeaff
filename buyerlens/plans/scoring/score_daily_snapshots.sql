-- Every later profile's score under each category's newest earlier model.
WITH RECURSIVE serving AS (
    SELECT grass_date, category, max((model_day, saved_at, model_id))[3] AS model_id
    FROM (SELECT DISTINCT grass_date FROM profile_snapshots)
    JOIN saved_models ON model_day < grass_date AND category IN ('category1', 'category2')
    GROUP BY ALL
),
paired AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, model_id, user_id, grass_date, category,
        coalesce(age_range, 'unknown') AS age, coalesce(gender, 'unknown') AS sex,
        coalesce(tenure_months, 0) AS tenure, coalesce(visits_30d, 0) AS visits,
        CASE WHEN NOT isnan(spend_30d) THEN spend_30d ELSE 0 END AS spend
    FROM profile_snapshots JOIN serving USING (grass_date)
    WHERE grass_region = 'TW' AND grass_date > '2020-10-31'
),
walk AS (
    SELECT row_no, model_id, tree_no, p AS profile, n AS node,
        tree_weight * prediction AS gain, NULL::TEXT AS decided_by
    FROM paired AS p JOIN model_nodes AS n USING (model_id)
    WHERE node_no = 0
    UNION ALL
    SELECT row_no, w.model_id, w.tree_no, profile, child,
        child.tree_weight * child.prediction - node.tree_weight * node.prediction, node.feature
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
margins AS (
    SELECT row_no, round(coalesce(sum(gain), 0), 8) AS margin
    FROM paired LEFT JOIN walk USING (row_no)
    GROUP BY ALL
)
SELECT user_id, grass_date, category, model_id, margin,
    1 / (1 + exp(-2 * margin)) AS probability, (margin > 0)::INT AS prediction
FROM paired JOIN margins USING (row_no)
