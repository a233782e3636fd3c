WITH c AS (SELECT count(*) AS n_all, count(DISTINCT listing_id) AS n FROM house_listings),
z AS (SELECT n_all, n, CAST(ceil(0.3 * n) AS BIGINT) AS held FROM c)
SELECT 'all' AS set_name, n_all AS n_rows, 10 AS feature_columns, 1 AS label_columns FROM z
UNION ALL SELECT 'distinct', n, 10, 1 FROM z
UNION ALL SELECT 'train', n - held, 10, 1 FROM z
UNION ALL SELECT 'validation', held - CAST(ceil(held / 2.0) AS BIGINT), 10, 1 FROM z
UNION ALL SELECT 'test', CAST(ceil(held / 2.0) AS BIGINT), 10, 1 FROM z
