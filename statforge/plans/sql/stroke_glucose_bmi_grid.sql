WITH a AS (
  SELECT CAST(trim(bmi) AS DOUBLE) AS b, CAST(avg_glucose_level AS DOUBLE) AS g FROM stroke_patients
  WHERE regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND avg_glucose_level IS NOT NULL
)
SELECT CAST(5 * floor(b / 5) AS DOUBLE) AS bmi_low, CAST(20 * floor(g / 20) AS DOUBLE) AS glucose_low, count(*) AS n
FROM a GROUP BY ALL
