WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey) WHERE rk = 1
), split AS (
  SELECT *, row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'arthritis_split', CAST(respondent_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0), respondent_id) <= count(*) OVER () // 3 AS is_test FROM cur
), b AS (SELECT min(height_cm) AS lo_height_cm, max(height_cm) AS hi_height_cm, min(weight_kg) AS lo_weight_kg, max(weight_kg) AS hi_weight_kg, min(weight_lb) AS lo_weight_lb, max(weight_lb) AS hi_weight_lb FROM cur),
disc AS (
  SELECT respondent_id, arthritis AS y, is_test,
         CAST(state_code AS VARCHAR) AS state_code,
         CAST(sex AS VARCHAR) AS sex,
         CAST(age_group AS VARCHAR) AS age_group,
         CAST(general_health AS VARCHAR) AS general_health,
         CAST(income_group AS VARCHAR) AS income_group,
         CAST(education AS VARCHAR) AS education,
         CAST(exercise AS VARCHAR) AS exercise,
         CAST(smoker AS VARCHAR) AS smoker,
         CAST(depression AS VARCHAR) AS depression,
         CAST(diabetes AS VARCHAR) AS diabetes,
         CAST(bmi_category AS VARCHAR) AS bmi_category,
         CAST(phone_type AS VARCHAR) AS phone_type,
         CAST(survey_year AS VARCHAR) AS survey_year,
         CAST(CASE WHEN b.hi_height_cm = b.lo_height_cm AND height_cm IS NOT NULL THEN 0 WHEN height_cm IS NOT NULL THEN least(9, CAST(floor(10 * (height_cm - b.lo_height_cm) / (b.hi_height_cm - b.lo_height_cm)) AS BIGINT)) END AS VARCHAR) AS height_cm,
         CAST(CASE WHEN b.hi_weight_kg = b.lo_weight_kg AND weight_kg IS NOT NULL THEN 0 WHEN weight_kg IS NOT NULL THEN least(9, CAST(floor(10 * (weight_kg - b.lo_weight_kg) / (b.hi_weight_kg - b.lo_weight_kg)) AS BIGINT)) END AS VARCHAR) AS weight_kg,
         CAST(CASE WHEN b.hi_weight_lb = b.lo_weight_lb AND weight_lb IS NOT NULL THEN 0 WHEN weight_lb IS NOT NULL THEN least(9, CAST(floor(10 * (weight_lb - b.lo_weight_lb) / (b.hi_weight_lb - b.lo_weight_lb)) AS BIGINT)) END AS VARCHAR) AS weight_lb
  FROM split, b
), long AS (
  SELECT * FROM disc UNPIVOT INCLUDE NULLS (category FOR feature IN (state_code, sex, age_group, general_health, income_group, education, exercise, smoker, depression, diabetes, bmi_category, phone_type, survey_year, height_cm, weight_kg, weight_lb))
), rules AS (
  SELECT feature, category, count(*) AS n, sum(y) AS n1, CASE WHEN sum(y) > count(*) - sum(y) THEN 1 ELSE 0 END AS pred
  FROM long WHERE NOT is_test GROUP BY feature, category
), best AS (
  SELECT feature FROM (
    SELECT feature, sum(greatest(n1, n - n1)) / sum(n) AS acc FROM rules GROUP BY feature
  ) ORDER BY acc DESC, feature LIMIT 1
), majority AS (
  SELECT CASE WHEN avg(y) > 0.5 THEN 1 ELSE 0 END AS m FROM disc WHERE NOT is_test
)
SELECT l.respondent_id, l.y AS arthritis, l.feature, CAST(coalesce(r.pred, (SELECT m FROM majority)) AS INTEGER) AS predicted
FROM long l JOIN best USING (feature)
LEFT JOIN rules r ON r.feature = l.feature AND r.category IS NOT DISTINCT FROM l.category
WHERE l.is_test
