SELECT id,
       CASE WHEN regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(bmi) AS DOUBLE) END AS bmi_n,
       CAST(avg_glucose_level AS DOUBLE) AS glucose,
       (regexp_matches(trim(bmi), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND avg_glucose_level IS NOT NULL) IS TRUE AS is_analysis
FROM stroke_patients
