-- Log loss and errors on a labeled day after each tree.
WITH RECURSIVE paired AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, model_id, 2 * label_category2 - 1 AS y,
        coalesce(age_range, 'unknown') AS age, coalesce(gender, 'unknown') AS sex,
        coalesce(tenure_months, 0) AS tenure, coalesce(visits_30d, 0) AS visits,
        CASE WHEN NOT isnan(spend_30d) THEN spend_30d ELSE 0 END AS spend
    FROM profile_snapshots, saved_models
    WHERE category = 'category2' AND model_day = '2020-10-29'
        AND grass_region = 'TW' AND grass_date = '2020-10-31' AND label_category2 IN (0, 1)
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
    SELECT model_id, tree_no, y,
        sum(coalesce(sum(gain), 0)) OVER (PARTITION BY row_no ORDER BY tree_no) AS margin
    FROM paired
    JOIN (SELECT DISTINCT model_id, tree_no FROM model_nodes) USING (model_id)
    LEFT JOIN walk USING (row_no, model_id, tree_no)
    GROUP BY row_no, model_id, tree_no, y
)
SELECT model_id, tree_no, avg(ln(1 + exp(-2 * y * margin))) AS log_loss,
    count(*) FILTER ((round(margin, 8) > 0) <> (y = 1)) AS n_errors
FROM margins
GROUP BY ALL
