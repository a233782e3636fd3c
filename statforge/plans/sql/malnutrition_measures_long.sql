WITH labelled AS (
  SELECT *, CASE IncomeClass WHEN 0 THEN 'Low Income' WHEN 1 THEN 'Lower Middle Income'
            WHEN 2 THEN 'Upper Middle Income' WHEN 3 THEN 'High Income' END AS income_label
  FROM country_averages
), long AS (
  SELECT Country, income_label, 'SevereWasting' AS measure, CAST(SevereWasting AS DOUBLE) AS value FROM labelled
  UNION ALL SELECT Country, income_label, 'Wasting', CAST(Wasting AS DOUBLE) FROM labelled
  UNION ALL SELECT Country, income_label, 'Stunting', CAST(Stunting AS DOUBLE) FROM labelled
  UNION ALL SELECT Country, income_label, 'Underweight', CAST(Underweight AS DOUBLE) FROM labelled
)
SELECT Country, income_label, measure, value FROM long
WHERE value IS NOT NULL AND income_label IS NOT NULL
