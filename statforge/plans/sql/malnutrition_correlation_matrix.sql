SELECT 'SevereWasting' AS measure_a, 'Wasting' AS measure_b,
       count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Wasting IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Wasting IS NOT NULL) >= 2
             AND var_samp(SevereWasting) FILTER (WHERE Wasting IS NOT NULL) > 0
             AND var_samp(Wasting) FILTER (WHERE SevereWasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(SevereWasting, Wasting) /
                 (stddev_samp(SevereWasting) FILTER (WHERE Wasting IS NOT NULL) * stddev_samp(Wasting) FILTER (WHERE SevereWasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'SevereWasting' AS measure_a, 'Overweight' AS measure_b,
       count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Overweight IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Overweight IS NOT NULL) >= 2
             AND var_samp(SevereWasting) FILTER (WHERE Overweight IS NOT NULL) > 0
             AND var_samp(Overweight) FILTER (WHERE SevereWasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(SevereWasting, Overweight) /
                 (stddev_samp(SevereWasting) FILTER (WHERE Overweight IS NOT NULL) * stddev_samp(Overweight) FILTER (WHERE SevereWasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'SevereWasting' AS measure_a, 'Stunting' AS measure_b,
       count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Stunting IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Stunting IS NOT NULL) >= 2
             AND var_samp(SevereWasting) FILTER (WHERE Stunting IS NOT NULL) > 0
             AND var_samp(Stunting) FILTER (WHERE SevereWasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(SevereWasting, Stunting) /
                 (stddev_samp(SevereWasting) FILTER (WHERE Stunting IS NOT NULL) * stddev_samp(Stunting) FILTER (WHERE SevereWasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'SevereWasting' AS measure_a, 'Underweight' AS measure_b,
       count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Underweight IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE SevereWasting IS NOT NULL AND Underweight IS NOT NULL) >= 2
             AND var_samp(SevereWasting) FILTER (WHERE Underweight IS NOT NULL) > 0
             AND var_samp(Underweight) FILTER (WHERE SevereWasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(SevereWasting, Underweight) /
                 (stddev_samp(SevereWasting) FILTER (WHERE Underweight IS NOT NULL) * stddev_samp(Underweight) FILTER (WHERE SevereWasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'Wasting' AS measure_a, 'Overweight' AS measure_b,
       count(*) FILTER (WHERE Wasting IS NOT NULL AND Overweight IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE Wasting IS NOT NULL AND Overweight IS NOT NULL) >= 2
             AND var_samp(Wasting) FILTER (WHERE Overweight IS NOT NULL) > 0
             AND var_samp(Overweight) FILTER (WHERE Wasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(Wasting, Overweight) /
                 (stddev_samp(Wasting) FILTER (WHERE Overweight IS NOT NULL) * stddev_samp(Overweight) FILTER (WHERE Wasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'Wasting' AS measure_a, 'Stunting' AS measure_b,
       count(*) FILTER (WHERE Wasting IS NOT NULL AND Stunting IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE Wasting IS NOT NULL AND Stunting IS NOT NULL) >= 2
             AND var_samp(Wasting) FILTER (WHERE Stunting IS NOT NULL) > 0
             AND var_samp(Stunting) FILTER (WHERE Wasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(Wasting, Stunting) /
                 (stddev_samp(Wasting) FILTER (WHERE Stunting IS NOT NULL) * stddev_samp(Stunting) FILTER (WHERE Wasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'Wasting' AS measure_a, 'Underweight' AS measure_b,
       count(*) FILTER (WHERE Wasting IS NOT NULL AND Underweight IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE Wasting IS NOT NULL AND Underweight IS NOT NULL) >= 2
             AND var_samp(Wasting) FILTER (WHERE Underweight IS NOT NULL) > 0
             AND var_samp(Underweight) FILTER (WHERE Wasting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(Wasting, Underweight) /
                 (stddev_samp(Wasting) FILTER (WHERE Underweight IS NOT NULL) * stddev_samp(Underweight) FILTER (WHERE Wasting IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'Overweight' AS measure_a, 'Stunting' AS measure_b,
       count(*) FILTER (WHERE Overweight IS NOT NULL AND Stunting IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE Overweight IS NOT NULL AND Stunting IS NOT NULL) >= 2
             AND var_samp(Overweight) FILTER (WHERE Stunting IS NOT NULL) > 0
             AND var_samp(Stunting) FILTER (WHERE Overweight IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(Overweight, Stunting) /
                 (stddev_samp(Overweight) FILTER (WHERE Stunting IS NOT NULL) * stddev_samp(Stunting) FILTER (WHERE Overweight IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'Overweight' AS measure_a, 'Underweight' AS measure_b,
       count(*) FILTER (WHERE Overweight IS NOT NULL AND Underweight IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE Overweight IS NOT NULL AND Underweight IS NOT NULL) >= 2
             AND var_samp(Overweight) FILTER (WHERE Underweight IS NOT NULL) > 0
             AND var_samp(Underweight) FILTER (WHERE Overweight IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(Overweight, Underweight) /
                 (stddev_samp(Overweight) FILTER (WHERE Underweight IS NOT NULL) * stddev_samp(Underweight) FILTER (WHERE Overweight IS NOT NULL)))) END AS r
FROM country_averages
UNION ALL
SELECT 'Stunting' AS measure_a, 'Underweight' AS measure_b,
       count(*) FILTER (WHERE Stunting IS NOT NULL AND Underweight IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE Stunting IS NOT NULL AND Underweight IS NOT NULL) >= 2
             AND var_samp(Stunting) FILTER (WHERE Underweight IS NOT NULL) > 0
             AND var_samp(Underweight) FILTER (WHERE Stunting IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(Stunting, Underweight) /
                 (stddev_samp(Stunting) FILTER (WHERE Underweight IS NOT NULL) * stddev_samp(Underweight) FILTER (WHERE Stunting IS NOT NULL)))) END AS r
FROM country_averages
