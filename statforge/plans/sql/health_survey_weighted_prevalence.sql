WITH cur AS (
  SELECT respondent_id, state_code, arthritis FROM health_survey
  QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY loaded_at DESC) = 1
), rec AS (
  SELECT state_code, stratum, psu, final_weight AS w, arthritis AS y
  FROM cur JOIN (SELECT DISTINCT * FROM health_survey_weights) USING (respondent_id) WHERE final_weight > 0
), state AS (
  SELECT state_code, count(*) AS n_records, sum(w) AS population, sum(w * y) / sum(w) AS prevalence FROM rec GROUP BY state_code
), unit AS (
  SELECT state_code, stratum, psu, sum(w * (y - prevalence) / population) AS z
  FROM rec JOIN state USING (state_code) GROUP BY state_code, stratum, psu
), centred AS (
  SELECT state_code, stratum, z - avg(z) OVER s AS d, count(*) OVER s AS m FROM unit WINDOW s AS (PARTITION BY state_code, stratum)
), error AS (
  SELECT state_code, sqrt(sum(CASE WHEN m > 1 THEN m / (m - 1) * d * d ELSE 0 END)) AS std_error FROM centred GROUP BY state_code
)
SELECT state_code, n_records, population, prevalence, std_error,
       prevalence - 1.959964 * std_error AS ci_low, prevalence + 1.959964 * std_error AS ci_high
FROM state JOIN error USING (state_code)
