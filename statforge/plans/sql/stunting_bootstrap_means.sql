WITH v AS (
  SELECT Stunting AS x, row_number() OVER (ORDER BY Country) AS pos FROM country_averages WHERE Stunting IS NOT NULL
), m AS (SELECT count(*) AS m FROM v),
draws AS (
  SELECT CAST(s.sample_size AS INTEGER) AS sample_size, CAST(r.replicate AS INTEGER) AS replicate, d.d
  FROM (VALUES (10), (20), (30), (40)) s(sample_size),
       range(1, 501) r(replicate),
       LATERAL (SELECT * FROM range(1, s.sample_size + 1) t(d)) d
), picked AS (
  SELECT sample_size, replicate,
         CAST(floor((('0x' || substr(md5(concat_ws(':', '42', 'bootstrap', CAST(sample_size AS VARCHAR), CAST(replicate AS VARCHAR), CAST(d AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0) * (SELECT m FROM m)) AS BIGINT) + 1 AS pos
  FROM draws
)
SELECT p.sample_size, p.replicate, avg(v.x) AS mean FROM picked p JOIN v USING (pos) GROUP BY p.sample_size, p.replicate
