WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey) WHERE rk = 1
), split AS (
  SELECT *, row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'arthritis_split', CAST(respondent_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0), respondent_id) <= count(*) OVER () // 3 AS is_test FROM cur
), tr AS (SELECT * FROM split WHERE NOT is_test),
te AS (SELECT * FROM split WHERE is_test),
prior AS (SELECT arthritis AS c, ln(count(*) / (SELECT count(*) FROM tr)) AS lp FROM tr GROUP BY arthritis),
tlong AS (
  SELECT * FROM (SELECT arthritis AS c, CAST(state_code AS VARCHAR) AS state_code, CAST(sex AS VARCHAR) AS sex, CAST(age_group AS VARCHAR) AS age_group, CAST(general_health AS VARCHAR) AS general_health, CAST(income_group AS VARCHAR) AS income_group, CAST(education AS VARCHAR) AS education, CAST(exercise AS VARCHAR) AS exercise, CAST(smoker AS VARCHAR) AS smoker, CAST(depression AS VARCHAR) AS depression, CAST(diabetes AS VARCHAR) AS diabetes, CAST(bmi_category AS VARCHAR) AS bmi_category, CAST(phone_type AS VARCHAR) AS phone_type, CAST(survey_year AS VARCHAR) AS survey_year FROM tr) UNPIVOT (value FOR feature IN (state_code, sex, age_group, general_health, income_group, education, exercise, smoker, depression, diabetes, bmi_category, phone_type, survey_year))
), counts AS (SELECT feature, value, c, count(*) AS k FROM tlong GROUP BY ALL),
nonnull AS (SELECT feature, c, count(*) AS m FROM tlong GROUP BY ALL),
levels AS (SELECT feature, count(DISTINCT value) AS v FROM tlong GROUP BY feature),
qlong AS (
  SELECT * FROM (SELECT respondent_id, CAST(state_code AS VARCHAR) AS state_code, CAST(sex AS VARCHAR) AS sex, CAST(age_group AS VARCHAR) AS age_group, CAST(general_health AS VARCHAR) AS general_health, CAST(income_group AS VARCHAR) AS income_group, CAST(education AS VARCHAR) AS education, CAST(exercise AS VARCHAR) AS exercise, CAST(smoker AS VARCHAR) AS smoker, CAST(depression AS VARCHAR) AS depression, CAST(diabetes AS VARCHAR) AS diabetes, CAST(bmi_category AS VARCHAR) AS bmi_category, CAST(phone_type AS VARCHAR) AS phone_type, CAST(survey_year AS VARCHAR) AS survey_year FROM te) UNPIVOT (value FOR feature IN (state_code, sex, age_group, general_health, income_group, education, exercise, smoker, depression, diabetes, bmi_category, phone_type, survey_year))
), cat AS (
  SELECT q.respondent_id,
         sum(ln(coalesce(k0.k, 0) + 1) - ln(coalesce(n0.m, 0) + l.v)) AS l0,
         sum(ln(coalesce(k1.k, 0) + 1) - ln(coalesce(n1.m, 0) + l.v)) AS l1
  FROM qlong q JOIN levels l USING (feature)
  LEFT JOIN counts k0 ON k0.feature = q.feature AND k0.value = q.value AND k0.c = 0
  LEFT JOIN counts k1 ON k1.feature = q.feature AND k1.value = q.value AND k1.c = 1
  LEFT JOIN nonnull n0 ON n0.feature = q.feature AND n0.c = 0
  LEFT JOIN nonnull n1 ON n1.feature = q.feature AND n1.c = 1
  GROUP BY q.respondent_id
), moments AS (
  SELECT arthritis AS c,
         avg(height_cm) AS mu_height_cm, stddev_samp(height_cm) AS sd_height_cm,
         avg(weight_kg) AS mu_weight_kg, stddev_samp(weight_kg) AS sd_weight_kg,
         avg(weight_lb) AS mu_weight_lb, stddev_samp(weight_lb) AS sd_weight_lb
  FROM tr GROUP BY arthritis
), scored AS (
  SELECT t.respondent_id, t.arthritis,
         (SELECT lp FROM prior WHERE c = 0) + coalesce(cat.l0, 0) + coalesce(CASE WHEN t.height_cm IS NOT NULL AND m0.sd_height_cm > 0 THEN -ln(m0.sd_height_cm * sqrt(2 * pi())) - power((t.height_cm - m0.mu_height_cm) / m0.sd_height_cm, 2) / 2 END, 0) + coalesce(CASE WHEN t.weight_kg IS NOT NULL AND m0.sd_weight_kg > 0 THEN -ln(m0.sd_weight_kg * sqrt(2 * pi())) - power((t.weight_kg - m0.mu_weight_kg) / m0.sd_weight_kg, 2) / 2 END, 0) + coalesce(CASE WHEN t.weight_lb IS NOT NULL AND m0.sd_weight_lb > 0 THEN -ln(m0.sd_weight_lb * sqrt(2 * pi())) - power((t.weight_lb - m0.mu_weight_lb) / m0.sd_weight_lb, 2) / 2 END, 0) AS l0,
         (SELECT lp FROM prior WHERE c = 1) + coalesce(cat.l1, 0) + coalesce(CASE WHEN t.height_cm IS NOT NULL AND m1.sd_height_cm > 0 THEN -ln(m1.sd_height_cm * sqrt(2 * pi())) - power((t.height_cm - m1.mu_height_cm) / m1.sd_height_cm, 2) / 2 END, 0) + coalesce(CASE WHEN t.weight_kg IS NOT NULL AND m1.sd_weight_kg > 0 THEN -ln(m1.sd_weight_kg * sqrt(2 * pi())) - power((t.weight_kg - m1.mu_weight_kg) / m1.sd_weight_kg, 2) / 2 END, 0) + coalesce(CASE WHEN t.weight_lb IS NOT NULL AND m1.sd_weight_lb > 0 THEN -ln(m1.sd_weight_lb * sqrt(2 * pi())) - power((t.weight_lb - m1.mu_weight_lb) / m1.sd_weight_lb, 2) / 2 END, 0) AS l1
  FROM te t LEFT JOIN cat USING (respondent_id)
  CROSS JOIN (SELECT * FROM moments WHERE c = 0) m0
  CROSS JOIN (SELECT * FROM moments WHERE c = 1) m1
)
SELECT respondent_id, arthritis, 1 / (1 + exp(l0 - l1)) AS p_arthritis,
       CASE WHEN 1 / (1 + exp(l0 - l1)) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM scored
