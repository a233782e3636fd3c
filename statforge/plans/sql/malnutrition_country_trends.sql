WITH est AS (
  SELECT DISTINCT * FROM survey_estimates
), long AS (
  SELECT ISO, 'Stunting' AS measure, Year, Stunting AS value FROM est
  UNION ALL SELECT ISO, 'Wasting', Year, Wasting FROM est
  UNION ALL SELECT ISO, 'Underweight', Year, Underweight FROM est
)
SELECT ISO, measure, count(*) AS n_estimates, min(Year) AS first_year, max(Year) AS last_year,
       CASE WHEN min(Year) < max(Year) THEN regr_slope(value, Year) END AS slope
FROM long WHERE value IS NOT NULL GROUP BY ISO, measure
