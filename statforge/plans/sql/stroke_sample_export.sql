WITH clean AS (
  SELECT * FROM stroke_patients
  WHERE regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id, gender, age, hypertension, heart_disease, ever_married, work_type, Residence_type, avg_glucose_level, bmi, smoking_status, stroke ORDER BY id) AS copy FROM clean
)
SELECT id, gender, age, hypertension, heart_disease, ever_married, work_type, Residence_type, avg_glucose_level, bmi, smoking_status, stroke FROM numbered
ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'stroke_sample', CAST(id AS VARCHAR), CAST(copy AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0), id, copy
LIMIT 1000
