WITH lines AS (
  SELECT 'train' AS source, regexp_replace(line, '\r$', '') AS body FROM phone_train_lines
  UNION ALL SELECT 'test', regexp_replace(line, '\r$', '') FROM phone_test_lines
), split AS (SELECT source, body, string_split(body, ',') AS f FROM lines)
SELECT source,
       TRY_CAST(trim(f[1]) AS INTEGER) AS battery_power,
       TRY_CAST(trim(f[2]) AS INTEGER) AS blue,
       TRY_CAST(trim(f[3]) AS DOUBLE) AS clock_speed,
       TRY_CAST(trim(f[4]) AS INTEGER) AS dual_sim,
       TRY_CAST(trim(f[5]) AS INTEGER) AS fc,
       TRY_CAST(trim(f[6]) AS INTEGER) AS four_g,
       TRY_CAST(trim(f[7]) AS INTEGER) AS int_memory,
       TRY_CAST(trim(f[8]) AS DOUBLE) AS m_dep,
       TRY_CAST(trim(f[9]) AS INTEGER) AS mobile_wt,
       TRY_CAST(trim(f[10]) AS INTEGER) AS n_cores,
       TRY_CAST(trim(f[11]) AS INTEGER) AS pc,
       TRY_CAST(trim(f[12]) AS INTEGER) AS px_height,
       TRY_CAST(trim(f[13]) AS INTEGER) AS px_width,
       TRY_CAST(trim(f[14]) AS INTEGER) AS ram,
       TRY_CAST(trim(f[15]) AS INTEGER) AS sc_h,
       TRY_CAST(trim(f[16]) AS INTEGER) AS sc_w,
       TRY_CAST(trim(f[17]) AS INTEGER) AS talk_time,
       TRY_CAST(trim(f[18]) AS INTEGER) AS three_g,
       TRY_CAST(trim(f[19]) AS INTEGER) AS touch_screen,
       TRY_CAST(trim(f[20]) AS INTEGER) AS wifi,
       TRY_CAST(trim(f[21]) AS INTEGER) AS price_range
FROM split
WHERE len(f) = 21 AND regexp_full_match(body, '^[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*,[ ]*[+-]?[0-9]+[ ]*$') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[4]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[5]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[6]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[7]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[9]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[10]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[11]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[12]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[13]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[14]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[15]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[16]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[17]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[18]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[19]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[20]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[21]) AS INTEGER) IS NOT NULL
