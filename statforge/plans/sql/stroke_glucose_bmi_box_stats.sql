WITH a AS (
  SELECT id, CAST(trim(bmi) AS DOUBLE) AS b, CAST(avg_glucose_level AS DOUBLE) AS g FROM stroke_patients
  WHERE regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND avg_glucose_level IS NOT NULL
), long AS (
  SELECT 'avg_glucose_level' AS measure, g AS value FROM a UNION ALL SELECT 'bmi', b FROM a
), kept AS (
  SELECT measure, value, row_number() OVER (PARTITION BY measure ORDER BY value) AS r,
         count(*) OVER (PARTITION BY measure) AS n FROM long
), hinge AS (
  SELECT DISTINCT measure, n, floor((n + 3) / 2) / 2 AS d, (n + 1) / 2.0 AS m FROM kept
), q AS (
  SELECT h.measure, h.n,
    (min(value) FILTER (WHERE r = floor(h.d)) + min(value) FILTER (WHERE r = ceil(h.d))) / 2 AS q1,
    (min(value) FILTER (WHERE r = floor(h.m)) + min(value) FILTER (WHERE r = ceil(h.m))) / 2 AS median,
    (min(value) FILTER (WHERE r = floor(h.n + 1 - h.d)) + min(value) FILTER (WHERE r = ceil(h.n + 1 - h.d))) / 2 AS q3
  FROM hinge h JOIN kept USING (measure) GROUP BY ALL
)
SELECT q.measure, q.n, q.q1, q.median, q.q3,
       min(k.value) FILTER (WHERE k.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(k.value) FILTER (WHERE k.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE k.value < q.q1 - 1.5 * (q.q3 - q.q1) OR k.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN kept k USING (measure)
GROUP BY q.measure, q.n, q.q1, q.median, q.q3
