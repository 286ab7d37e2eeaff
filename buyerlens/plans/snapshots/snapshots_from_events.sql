-- One labeled profile per user and day with events.
SELECT user_id, ts::DATE AS ds, count(*) AS n_events,
    max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS label_purchase,
    max(CASE WHEN event_type = 'signup' THEN 1 ELSE 0 END) AS label_signup,
    max(CASE WHEN value > 150 AND NOT isnan(value) THEN 1 ELSE 0 END) AS label_highvalue,
    coalesce(c_mktsegment, 'unknown') AS segment, coalesce(r_name, 'unknown') AS home_region
FROM events
LEFT JOIN customer ON c_custkey = user_id
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
