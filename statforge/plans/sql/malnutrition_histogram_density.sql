WITH long AS (
  SELECT 'Stunting' AS measure, Stunting AS value FROM country_averages WHERE Stunting BETWEEN 0 AND 60
  UNION ALL SELECT 'Underweight', Underweight FROM country_averages WHERE Underweight BETWEEN 0 AND 60
  UNION ALL SELECT 'Wasting', Wasting FROM country_averages WHERE Wasting BETWEEN 0 AND 30
  UNION ALL SELECT 'Overweight', Overweight FROM country_averages WHERE Overweight BETWEEN 0 AND 30
), bins AS (
  SELECT measure, CAST(ceil(value / 1.0 - 0.5) AS DOUBLE) AS bin_center, count(*) AS n FROM long GROUP BY ALL
), totals AS (SELECT measure, count(*) AS m FROM long GROUP BY measure)
SELECT b.measure, b.bin_center, b.n, b.n / (t.m * 1.0) AS density
FROM bins b JOIN totals t USING (measure)
