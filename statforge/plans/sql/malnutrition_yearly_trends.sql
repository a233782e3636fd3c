WITH long AS (
  SELECT Year, 'Stunting' AS measure, Stunting AS value FROM survey_estimates
  UNION ALL SELECT Year, 'Wasting', Wasting FROM survey_estimates
  UNION ALL SELECT Year, 'Underweight', Underweight FROM survey_estimates
)
SELECT measure, Year, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       CASE WHEN count(*) = count(value) THEN avg(value) END AS mean_strict,
       avg(value) AS mean_skip
FROM long WHERE Year IN (2010, 2011, 2012, 2013, 2018, 2019)
GROUP BY measure, Year
