WITH labelled AS (
  SELECT *, CASE IncomeClass WHEN 0 THEN 'Low Income' WHEN 1 THEN 'Lower Middle Income'
            WHEN 2 THEN 'Upper Middle Income' WHEN 3 THEN 'High Income' END AS income_label
  FROM country_averages
), long AS (
  SELECT income_label, 'SevereWasting' AS measure, CAST(SevereWasting AS DOUBLE) AS value FROM labelled
  UNION ALL SELECT income_label, 'Wasting', Wasting FROM labelled
  UNION ALL SELECT income_label, 'Stunting', Stunting FROM labelled
  UNION ALL SELECT income_label, 'Underweight', Underweight FROM labelled
), kept AS (
  SELECT measure, income_label, value,
         row_number() OVER (PARTITION BY measure, income_label ORDER BY value) AS r,
         count(*) OVER (PARTITION BY measure, income_label) AS n
  FROM long WHERE value IS NOT NULL AND income_label IS NOT NULL
), pos AS (
  SELECT DISTINCT measure, income_label, n, p,
         least(n, greatest(1, n * p + 0.5)) AS h
  FROM kept, (VALUES (0.25), (0.5), (0.75)) t(p)
), q AS (
  SELECT pos.measure, pos.income_label, pos.n, pos.p,
         min(value) FILTER (WHERE r = floor(h)) +
         (h - floor(h)) * (min(value) FILTER (WHERE r = least(floor(h) + 1, pos.n)) - min(value) FILTER (WHERE r = floor(h))) AS qv
  FROM pos JOIN kept USING (measure, income_label)
  GROUP BY pos.measure, pos.income_label, pos.n, pos.p, pos.h
), wide AS (
  SELECT measure, income_label, n,
         max(qv) FILTER (WHERE p = 0.25) AS q1, max(qv) FILTER (WHERE p = 0.5) AS median,
         max(qv) FILTER (WHERE p = 0.75) AS q3
  FROM q GROUP BY ALL
)
SELECT w.measure, w.income_label, w.n, w.q1, w.median, w.q3,
       min(k.value) FILTER (WHERE k.value >= w.q1 - 1.5 * (w.q3 - w.q1)) AS low_whisker,
       max(k.value) FILTER (WHERE k.value <= w.q3 + 1.5 * (w.q3 - w.q1)) AS high_whisker,
       count(*) FILTER (WHERE k.value < w.q1 - 1.5 * (w.q3 - w.q1) OR k.value > w.q3 + 1.5 * (w.q3 - w.q1)) AS n_outliers
FROM wide w JOIN kept k USING (measure, income_label)
GROUP BY w.measure, w.income_label, w.n, w.q1, w.median, w.q3
