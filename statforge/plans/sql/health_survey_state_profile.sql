WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey) WHERE rk = 1
)
SELECT state_code, count(*) AS n_respondents, avg(CAST(arthritis AS DOUBLE)) AS arthritis_rate, avg(weight_kg) AS mean_weight_kg,
       avg(CASE WHEN exercise = 'Yes' THEN 1.0 ELSE 0.0 END) AS exercise_yes_share
FROM cur GROUP BY state_code
