WITH labelled AS (
  SELECT CASE IncomeClass WHEN 0 THEN 'Low Income' WHEN 1 THEN 'Lower Middle Income'
              WHEN 2 THEN 'Upper Middle Income' WHEN 3 THEN 'High Income' END AS income_label
  FROM country_averages
)
SELECT income_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM labelled WHERE income_label IS NOT NULL GROUP BY income_label
