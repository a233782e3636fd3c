WITH cur AS (
  SELECT * FROM health_survey QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) = 1
), b AS (
  SELECT min(height_cm) AS lo_height_cm, max(height_cm) AS hi_height_cm,
         min(weight_kg) AS lo_weight_kg, max(weight_kg) AS hi_weight_kg,
         min(weight_lb) AS lo_weight_lb, max(weight_lb) AS hi_weight_lb
  FROM cur
)
SELECT respondent_id, state_code, survey_year, sex, age_group, general_health, income_group, education,
       exercise, smoker, depression, diabetes, bmi_category, phone_type,
       CASE WHEN height_cm IS NULL THEN NULL WHEN hi_height_cm = lo_height_cm THEN 0 ELSE least(9, floor(10 * (height_cm - lo_height_cm) / (hi_height_cm - lo_height_cm))) END::INTEGER AS height_cm,
       CASE WHEN weight_kg IS NULL THEN NULL WHEN hi_weight_kg = lo_weight_kg THEN 0 ELSE least(9, floor(10 * (weight_kg - lo_weight_kg) / (hi_weight_kg - lo_weight_kg))) END::INTEGER AS weight_kg,
       CASE WHEN weight_lb IS NULL THEN NULL WHEN hi_weight_lb = lo_weight_lb THEN 0 ELSE least(9, floor(10 * (weight_lb - lo_weight_lb) / (hi_weight_lb - lo_weight_lb))) END::INTEGER AS weight_lb,
       arthritis
FROM cur, b
