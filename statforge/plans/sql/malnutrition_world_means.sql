SELECT 'SevereWasting' AS measure, count(SevereWasting) AS n, avg(SevereWasting) AS mean FROM country_averages
UNION ALL SELECT 'Wasting', count(Wasting), avg(Wasting) FROM country_averages
UNION ALL SELECT 'Stunting', count(Stunting), avg(Stunting) FROM country_averages
UNION ALL SELECT 'Underweight', count(Underweight), avg(Underweight) FROM country_averages
