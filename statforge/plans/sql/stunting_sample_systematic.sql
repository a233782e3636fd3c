WITH frame AS (
  SELECT DISTINCT Idx, IncomeClass, Stunting FROM survey_estimates WHERE Stunting IS NOT NULL
), indexed AS (
  SELECT *, row_number() OVER (ORDER BY Idx) AS position, count(*) OVER () AS n_units FROM frame
), plan AS (
  SELECT DISTINCT n_units, CAST(ceil(n_units / 20.0) AS BIGINT) AS k FROM indexed
), start AS (
  SELECT k, CAST(floor((('0x' || substr(md5('42:systematic'), 1, 13))::BIGINT / 4503599627370496.0) * k) AS BIGINT) + 1 AS r FROM plan
)
SELECT Idx, position, Stunting FROM indexed, start
WHERE position >= r AND position <= r + 19 * k AND (position - r) % k = 0
