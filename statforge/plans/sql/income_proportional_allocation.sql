WITH frame AS (
  SELECT DISTINCT Idx, IncomeClass, Stunting FROM survey_estimates WHERE Stunting IS NOT NULL
), strata AS (SELECT IncomeClass, count(*) AS n_units FROM frame GROUP BY IncomeClass),
t AS (SELECT sum(n_units) AS total FROM strata),
b AS (
  SELECT s.IncomeClass, s.n_units, (least(20, t.total) * s.n_units) // t.total AS base,
         (least(20, t.total) * s.n_units) % t.total AS rem, least(20, t.total) AS n_eff
  FROM strata s, t
), r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, IncomeClass) AS rk, n_eff - sum(base) OVER () AS leftover FROM b
)
SELECT IncomeClass, n_units, CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS allocation FROM r
