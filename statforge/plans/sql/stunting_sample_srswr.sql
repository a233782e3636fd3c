WITH frame AS (
  SELECT DISTINCT Idx, IncomeClass, Stunting FROM survey_estimates WHERE Stunting IS NOT NULL
), indexed AS (
  SELECT *, row_number() OVER (ORDER BY Idx) AS position, count(*) OVER () AS n_units FROM frame
), draws AS (
  SELECT CAST(floor((('0x' || substr(md5(concat_ws(':', '42', 'srswr', CAST(j AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0) * (SELECT max(n_units) FROM indexed)) AS BIGINT) + 1 AS position
  FROM range(1, 21) t(j)
), counts AS (SELECT position, CAST(count(*) AS INTEGER) AS multiplicity FROM draws GROUP BY position)
SELECT i.Idx, i.Stunting, c.multiplicity FROM indexed i JOIN counts c USING (position)
