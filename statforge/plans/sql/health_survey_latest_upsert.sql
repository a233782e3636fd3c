SELECT respondent_id, state_code, survey_year, interview_date, loaded_at, sex, age_group, general_health, income_group, education, exercise, smoker, depression, diabetes, bmi_category, height_cm, weight_kg, weight_lb, phone_type, arthritis FROM (
  SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) AS rk FROM health_survey
) WHERE rk = 1
