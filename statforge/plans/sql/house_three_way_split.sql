WITH d AS (SELECT DISTINCT listing_id FROM house_listings),
r AS (
  SELECT listing_id, row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'house_split', CAST(listing_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0), listing_id) AS rk,
         count(*) OVER () AS n FROM d
), s AS (
  SELECT listing_id, rk, n - CAST(ceil(0.3 * n) AS BIGINT) AS n_train,
         CAST(ceil(0.3 * n) AS BIGINT) - CAST(ceil(CAST(ceil(0.3 * n) AS BIGINT) / 2.0) AS BIGINT) AS n_val FROM r
)
SELECT listing_id, CASE WHEN rk <= n_train THEN 'train' WHEN rk <= n_train + n_val THEN 'validation' ELSE 'test' END AS split
FROM s
