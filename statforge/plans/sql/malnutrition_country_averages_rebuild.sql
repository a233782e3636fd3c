WITH est AS (
  SELECT lower(trim(Country, E' \t\n\r\f\v')) AS name, * EXCLUDE (Country) FROM (SELECT DISTINCT * FROM survey_estimates)
), long AS (
  SELECT name, measure, value FROM (SELECT name, SevereWasting, Wasting, Overweight, Stunting, Underweight FROM est)
  UNPIVOT (value FOR measure IN (SevereWasting, Wasting, Overweight, Stunting, Underweight))
), published AS (
  SELECT Country, measure, value FROM (SELECT Country, SevereWasting, Wasting, Overweight, Stunting, Underweight FROM country_averages)
  UNPIVOT INCLUDE NULLS (value FOR measure IN (SevereWasting, Wasting, Overweight, Stunting, Underweight))
), means AS (
  SELECT name, measure, count(*) AS n, avg(value) AS mean FROM long GROUP BY name, measure
)
SELECT Country, p.measure, coalesce(n, 0) AS n_estimates, mean AS estimated_mean, value AS published_mean, mean - value AS difference
FROM published p LEFT JOIN means m ON m.name = lower(trim(Country, E' \t\n\r\f\v')) AND m.measure = p.measure
