-- The population stability index per region, later day and feature.
WITH cells AS (
    SELECT grass_region, grass_date, grass_date <= '2020-10-31' AS is_base, feature, word,
        CASE WHEN isfinite(number) THEN number END AS number
    FROM profile_snapshots, (
        VALUES ('age_range', coalesce(age_range, 'unknown'), NULL),
            ('gender', coalesce(gender, 'unknown'), NULL), ('spend_30d', NULL, spend_30d),
            ('tenure_months', NULL, tenure_months), ('visits_30d', NULL, visits_30d)
    ) AS f(feature, word, number)
    WHERE grass_date >= '2020-10-22'
),
edges AS (
    SELECT grass_region, feature,
        [numbers[(k * len(numbers) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT grass_region, feature, list(number ORDER BY number) AS numbers
        FROM cells
        WHERE is_base AND number IS NOT NULL
        GROUP BY ALL
    )
),
binned AS (
    SELECT grass_region, grass_date, is_base, feature,
        CASE WHEN number IS NULL THEN coalesce(word, 'missing')
            ELSE coalesce(len([edge FOR edge IN edges IF edge < number]), 0)::TEXT END AS bin
    FROM cells LEFT JOIN edges USING (grass_region, feature)
),
compared AS (
    SELECT d.grass_region, d.grass_date, feature, bin,
        count(*) FILTER (NOT is_base) AS in_day, count(*) FILTER (is_base) AS in_base
    FROM (SELECT DISTINCT grass_region, grass_date FROM cells WHERE NOT is_base) AS d
    JOIN binned AS b ON b.grass_region = d.grass_region AND (is_base OR b.grass_date = d.grass_date)
    WHERE d.grass_region IN (SELECT grass_region FROM cells WHERE is_base)
    GROUP BY ALL
),
shares AS (
    SELECT *, greatest(in_day / sum(in_day) OVER period, 0.0001) AS d,
        greatest(in_base / sum(in_base) OVER period, 0.0001) AS b
    FROM compared
    WINDOW period AS (PARTITION BY grass_region, grass_date, feature)
)
SELECT grass_region, grass_date, feature, sum(in_day)::BIGINT AS n_rows,
    sum((d - b) * ln(d / b)) AS psi
FROM shares
GROUP BY ALL
