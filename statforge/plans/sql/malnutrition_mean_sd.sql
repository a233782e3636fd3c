SELECT 'Stunting' AS measure, count(Stunting) AS n, avg(Stunting) AS mean,
       CASE WHEN count(Stunting) >= 2 THEN stddev_samp(Stunting) END AS sd FROM country_averages
UNION ALL SELECT 'Underweight', count(Underweight), avg(Underweight),
       CASE WHEN count(Underweight) >= 2 THEN stddev_samp(Underweight) END FROM country_averages
UNION ALL SELECT 'Wasting', count(Wasting), avg(Wasting),
       CASE WHEN count(Wasting) >= 2 THEN stddev_samp(Wasting) END FROM country_averages
UNION ALL SELECT 'Overweight', count(Overweight), avg(Overweight),
       CASE WHEN count(Overweight) >= 2 THEN stddev_samp(Overweight) END FROM country_averages
