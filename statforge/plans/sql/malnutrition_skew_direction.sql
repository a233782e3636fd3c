WITH moments AS (
  SELECT 'SevereWasting' AS measure, count(SevereWasting) AS n,
         avg(power(SevereWasting - (SELECT avg(SevereWasting) FROM country_averages), 2)) AS m2,
         avg(power(SevereWasting - (SELECT avg(SevereWasting) FROM country_averages), 3)) AS m3
  FROM country_averages
UNION ALL
  SELECT 'Wasting' AS measure, count(Wasting) AS n,
         avg(power(Wasting - (SELECT avg(Wasting) FROM country_averages), 2)) AS m2,
         avg(power(Wasting - (SELECT avg(Wasting) FROM country_averages), 3)) AS m3
  FROM country_averages
UNION ALL
  SELECT 'Overweight' AS measure, count(Overweight) AS n,
         avg(power(Overweight - (SELECT avg(Overweight) FROM country_averages), 2)) AS m2,
         avg(power(Overweight - (SELECT avg(Overweight) FROM country_averages), 3)) AS m3
  FROM country_averages
UNION ALL
  SELECT 'Stunting' AS measure, count(Stunting) AS n,
         avg(power(Stunting - (SELECT avg(Stunting) FROM country_averages), 2)) AS m2,
         avg(power(Stunting - (SELECT avg(Stunting) FROM country_averages), 3)) AS m3
  FROM country_averages
UNION ALL
  SELECT 'Underweight' AS measure, count(Underweight) AS n,
         avg(power(Underweight - (SELECT avg(Underweight) FROM country_averages), 2)) AS m2,
         avg(power(Underweight - (SELECT avg(Underweight) FROM country_averages), 3)) AS m3
  FROM country_averages
), sk AS (
  SELECT measure, n, CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness FROM moments
)
SELECT measure, n, skewness,
       CASE WHEN skewness > 0 THEN 'right' WHEN skewness < 0 THEN 'left' ELSE 'none' END AS direction
FROM sk
