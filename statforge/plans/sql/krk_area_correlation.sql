WITH g AS (
  SELECT line_no, result,
         CASE wking_file WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 WHEN 'f' THEN 6 WHEN 'g' THEN 7 WHEN 'h' THEN 8 END AS wking_x,
         CASE wrook_file WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 WHEN 'f' THEN 6 WHEN 'g' THEN 7 WHEN 'h' THEN 8 END AS wrook_x,
         CASE bking_file WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 WHEN 'f' THEN 6 WHEN 'g' THEN 7 WHEN 'h' THEN 8 END AS bking_x,
         wking_rank, wrook_rank, bking_rank
  FROM krk_positions WHERE result IN ('zero', 'one', 'two', 'three', 'four')
), a AS (
  SELECT *,
         sqrt(CAST((wrook_x - wking_x) * (wrook_x - wking_x) + (wrook_rank - wking_rank) * (wrook_rank - wking_rank) AS DOUBLE)) AS dist_wrook_wking,
         sqrt(CAST((wking_x - bking_x) * (wking_x - bking_x) + (wking_rank - bking_rank) * (wking_rank - bking_rank) AS DOUBLE)) AS dist_wking_bking,
         sqrt(CAST((bking_x - wrook_x) * (bking_x - wrook_x) + (bking_rank - wrook_rank) * (bking_rank - wrook_rank) AS DOUBLE)) AS dist_bking_wrook,
         CAST(abs((wrook_x - wking_x) * (bking_rank - wking_rank) - (bking_x - wking_x) * (wrook_rank - wking_rank)) AS DOUBLE) / 2 AS raw_area
  FROM g
), geo AS (
  SELECT line_no, result, wking_x, wrook_x, bking_x, dist_wrook_wking, dist_wking_bking, dist_bking_wrook,
         CASE WHEN raw_area > 0 THEN raw_area END AS area
  FROM a
), cand AS (
  SELECT line_no, result, area FROM geo WHERE area IS NOT NULL
), l AS (
  SELECT line_no, result, area, CASE result WHEN 'two' THEN 'one' WHEN 'three' THEN 'two' WHEN 'four' THEN 'three' END AS prev
  FROM cand WHERE result IN ('two', 'three', 'four')
), ranked AS (
  SELECT l.line_no, l.result, l.area, c.area AS true_value, c.line_no AS true_line_no,
         row_number() OVER (PARTITION BY l.line_no ORDER BY abs(l.area - c.area), c.line_no) AS rk
  FROM l LEFT JOIN cand c ON c.result = l.prev
), target AS (
  SELECT line_no, result, area, true_value, true_line_no FROM ranked WHERE rk = 1
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(area) > 0 AND var_samp(true_value) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(area, true_value) / (stddev_samp(area) * stddev_samp(true_value)))) END AS r
FROM target WHERE true_value IS NOT NULL
