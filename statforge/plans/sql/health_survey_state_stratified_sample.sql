WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey) WHERE rk = 1
), strata AS (SELECT state_code, count(*) AS n_units FROM cur GROUP BY state_code),
t AS (SELECT sum(n_units) AS total FROM strata),
b AS (
  SELECT s.state_code, s.n_units, (least(10000, t.total) * s.n_units) // t.total AS base,
         (least(10000, t.total) * s.n_units) % t.total AS rem, least(10000, t.total) AS n_eff
  FROM strata s, t
), r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, state_code) AS rk2, n_eff - sum(base) OVER () AS leftover FROM b
), alloc AS (
  SELECT state_code, n_units, base + CASE WHEN rk2 <= leftover THEN 1 ELSE 0 END AS allocation FROM r
), ranked AS (
  SELECT c.respondent_id, c.state_code, a.allocation, a.n_units,
         row_number() OVER (PARTITION BY c.state_code ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'state_sample', CAST(c.respondent_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0), c.respondent_id) AS pos
  FROM cur c JOIN alloc a USING (state_code)
)
SELECT respondent_id, state_code, allocation / n_units AS inclusion_prob FROM ranked WHERE pos <= allocation
