WITH a AS (
  SELECT * FROM stroke_patients
  WHERE regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND avg_glucose_level IS NOT NULL AND Residence_type IS NOT NULL
)
SELECT Residence_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM a GROUP BY Residence_type
