WITH long AS (
  SELECT Year, 'Stunting' AS measure, Stunting AS value FROM survey_estimates
  UNION ALL SELECT Year, 'Wasting', Wasting FROM survey_estimates
  UNION ALL SELECT Year, 'Underweight', Underweight FROM survey_estimates
), yearly AS (
  SELECT measure, Year, avg(value) AS mean FROM long WHERE value IS NOT NULL GROUP BY measure, Year
), lagged AS (
  SELECT *, lag(Year) OVER (PARTITION BY measure ORDER BY Year) AS prev_year,
            lag(mean) OVER (PARTITION BY measure ORDER BY Year) AS prev_mean
  FROM yearly
)
SELECT measure, Year, mean, prev_year, prev_mean, mean - prev_mean AS change,
       CASE WHEN prev_mean <> 0 THEN 100.0 * (mean - prev_mean) / prev_mean END AS pct_change
FROM lagged
