-- The ROC and precision-recall areas of one day's saves on a labeled day.
WITH RECURSIVE models AS (
    SELECT model_id, category FROM saved_models
    WHERE category IN ('category1', 'category2') AND model_day = '2020-10-29'
),
paired AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, model_id,
        if(category = 'category1', label_category1, label_category2) AS label,
        coalesce(age_range, 'unknown') AS age, coalesce(gender, 'unknown') AS sex,
        coalesce(tenure_months, 0) AS tenure, coalesce(visits_30d, 0) AS visits,
        CASE WHEN NOT isnan(spend_30d) THEN spend_30d ELSE 0 END AS spend
    FROM profile_snapshots, models
    WHERE grass_region = 'TW' AND grass_date = '2020-10-31' AND label IN (0, 1)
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
),
steps AS (
    SELECT model_id, margin,
        count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM paired JOIN margins USING (row_no)
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(p) OVER downward AS tp, sum(n) OVER downward AS fp,
        sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n
    FROM steps
    WINDOW whole AS (PARTITION BY model_id),
        downward AS (whole ORDER BY margin DESC)
),
points AS (
    SELECT *, tp / (tp + fp) AS here,
        lag(tp / (tp + fp)) OVER (PARTITION BY model_id ORDER BY margin DESC)
            AS previous
    FROM curve
),
areas AS (
    SELECT model_id, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
        coalesce(sum(p * (all_n - fp + n / 2)) / nullif(sum(p) * sum(n), 0), sign(sum(p)))
            AS roc_auc,
        coalesce(sum(p * (coalesce(previous, here) + here) / 2) / nullif(sum(p), 0), 0) AS pr_auc
    FROM points
    GROUP BY ALL
)
SELECT model_id, category, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
    roc_auc, pr_auc
FROM models LEFT JOIN areas USING (model_id)
