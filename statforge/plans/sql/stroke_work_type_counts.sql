WITH a AS (
  SELECT CASE WHEN work_type IS NULL THEN NULL
              WHEN work_type = 'children' THEN 'Children' WHEN work_type = 'Govt_job' THEN 'Govt Job'
              WHEN work_type = 'Self-employed' THEN 'Self Employed' WHEN work_type = 'Never_worked' THEN 'Never Worked'
              ELSE 'Private' END AS detailed
  FROM stroke_patients
  WHERE regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND avg_glucose_level IS NOT NULL
), long AS (
  SELECT 'detailed' AS coding, detailed AS label FROM a
  UNION ALL SELECT 'collapsed', CASE WHEN detailed IS NULL THEN NULL WHEN detailed = 'Private' THEN 'Private'
                                     ELSE 'Non-Private' END FROM a
)
SELECT coding, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY coding) AS share
FROM long WHERE label IS NOT NULL GROUP BY coding, label
