WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey) WHERE rk = 1
), b AS (SELECT min(height_cm) AS lo_height_cm, max(height_cm) AS hi_height_cm, min(weight_kg) AS lo_weight_kg, max(weight_kg) AS hi_weight_kg, min(weight_lb) AS lo_weight_lb, max(weight_lb) AS hi_weight_lb FROM cur),
disc AS (
  SELECT respondent_id, arthritis AS y,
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
  FROM cur, b
), long AS (
  SELECT * FROM disc UNPIVOT INCLUDE NULLS (category FOR feature IN (state_code, sex, age_group, general_health, income_group, education, exercise, smoker, depression, diabetes, bmi_category, phone_type, survey_year, height_cm, weight_kg, weight_lb))
), counts AS (
  SELECT feature, category, count(*) AS n, sum(y) AS n1 FROM long GROUP BY feature, category
), per AS (
  SELECT feature, n, n1,
         - CASE WHEN n1 > 0 THEN (n1 / n) * log2(n1 / n) ELSE 0 END
         - CASE WHEN n - n1 > 0 THEN ((n - n1) / n) * log2((n - n1) / n) ELSE 0 END AS hc
  FROM counts
), tot AS (
  SELECT feature, sum(n) AS t, sum(n1) AS t1, sum(n * hc) AS cond
  FROM per GROUP BY feature
), sp AS (
  SELECT p.feature, - sum((p.n / t.t) * log2(p.n / t.t)) AS split FROM per p JOIN tot t USING (feature) GROUP BY p.feature
), g AS (
  SELECT t.feature,
         (- CASE WHEN t1 > 0 THEN (t1 / t) * log2(t1 / t) ELSE 0 END
          - CASE WHEN t - t1 > 0 THEN ((t - t1) / t) * log2((t - t1) / t) ELSE 0 END) - cond / t AS gain, s.split
  FROM tot t JOIN sp s USING (feature)
), r AS (
  SELECT feature, CASE WHEN split > 0 THEN greatest(0.0, least(1.0, gain / split)) ELSE 0.0 END AS gain_ratio FROM g
)
SELECT feature, gain_ratio, CAST(row_number() OVER (ORDER BY gain_ratio DESC, feature) AS INTEGER) AS rank FROM r
