WITH a AS (
  SELECT CAST(trim(bmi) AS DOUBLE) AS b, CAST(avg_glucose_level AS DOUBLE) AS g FROM stroke_patients
  WHERE regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND avg_glucose_level IS NOT NULL
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(b) > 0 AND var_samp(g) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(b, g) / (stddev_samp(b) * stddev_samp(g)))) END AS r
FROM a
