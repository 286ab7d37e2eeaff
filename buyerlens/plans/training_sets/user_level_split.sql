-- The window's examples, split by MD5 buckets of the user.
WITH examples AS (
    SELECT DISTINCT category, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
        AND label IN (0, 1) AND user_id IS NOT NULL
),
counts AS (
    SELECT category,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM examples
    GROUP BY ALL
)
SELECT examples.*,
    CASE WHEN ('0x' || md5('test|' || user_id)[:8])::BIGINT % 10000 >= 9500 THEN 'test'
        WHEN label = 0
            AND ('0x' || md5('neg|' || user_id)[:8])::BIGINT % 10000 * negatives
                >= 20000 * positives
            THEN 'dropped'
        WHEN ('0x' || md5('val|' || user_id)[:8])::BIGINT % 10000 >= 8000 THEN 'validation'
        ELSE 'train' END AS split
FROM examples JOIN counts USING (category)
