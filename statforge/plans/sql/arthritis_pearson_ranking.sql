WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey) WHERE rk = 1
), raw AS (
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
         CAST(survey_year AS VARCHAR) AS survey_year
  FROM cur
), long AS (
  SELECT * FROM raw UNPIVOT INCLUDE NULLS (category FOR feature IN (state_code, sex, age_group, general_health, income_group, education, exercise, smoker, depression, diabetes, bmi_category, phone_type, survey_year))
), counts AS (
  SELECT feature, category, count(*) AS n, sum(y) AS n1 FROM long GROUP BY feature, category
), tot AS (SELECT feature, sum(n) AS t, sum(n1) AS t1 FROM counts GROUP BY feature),
cat AS (
  SELECT c.feature,
         sum((c.n / t.t) * CASE WHEN (c.n / t.t) * (1 - c.n / t.t) * (t.t1 / t.t) * (1 - t.t1 / t.t) > 0
             THEN abs((c.n1 / t.t - (c.n / t.t) * (t.t1 / t.t)) / sqrt((c.n / t.t) * (1 - c.n / t.t) * (t.t1 / t.t) * (1 - t.t1 / t.t)))
             ELSE 0.0 END) AS score
  FROM counts c JOIN tot t USING (feature) GROUP BY c.feature
), scores AS (
  SELECT * FROM cat UNION ALL SELECT 'height_cm' AS feature, CASE WHEN count(height_cm) >= 2 AND var_samp(height_cm) > 0 AND var_samp(CASE WHEN height_cm IS NOT NULL THEN arthritis END) > 0
            THEN abs(greatest(-1.0, least(1.0, covar_samp(height_cm, arthritis) / (stddev_samp(height_cm) * stddev_samp(CASE WHEN height_cm IS NOT NULL THEN arthritis END))))) ELSE 0.0 END AS score FROM cur
  UNION ALL SELECT 'weight_kg' AS feature, CASE WHEN count(weight_kg) >= 2 AND var_samp(weight_kg) > 0 AND var_samp(CASE WHEN weight_kg IS NOT NULL THEN arthritis END) > 0
            THEN abs(greatest(-1.0, least(1.0, covar_samp(weight_kg, arthritis) / (stddev_samp(weight_kg) * stddev_samp(CASE WHEN weight_kg IS NOT NULL THEN arthritis END))))) ELSE 0.0 END AS score FROM cur
  UNION ALL SELECT 'weight_lb' AS feature, CASE WHEN count(weight_lb) >= 2 AND var_samp(weight_lb) > 0 AND var_samp(CASE WHEN weight_lb IS NOT NULL THEN arthritis END) > 0
            THEN abs(greatest(-1.0, least(1.0, covar_samp(weight_lb, arthritis) / (stddev_samp(weight_lb) * stddev_samp(CASE WHEN weight_lb IS NOT NULL THEN arthritis END))))) ELSE 0.0 END AS score FROM cur
)
SELECT feature, score, CAST(row_number() OVER (ORDER BY score DESC, feature) AS INTEGER) AS rank FROM scores
