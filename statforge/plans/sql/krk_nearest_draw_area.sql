WITH g AS (
  SELECT line_no, result,
         CASE wking_file WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 WHEN 'f' THEN 6 WHEN 'g' THEN 7 WHEN 'h' THEN 8 END AS wking_x,
         CASE wrook_file WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 WHEN 'f' THEN 6 WHEN 'g' THEN 7 WHEN 'h' THEN 8 END AS wrook_x,
         CASE bking_file WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 WHEN 'f' THEN 6 WHEN 'g' THEN 7 WHEN 'h' THEN 8 END AS bking_x,
         wking_rank, wrook_rank, bking_rank
  FROM krk_positions 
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
), l AS (
  SELECT line_no, result, area FROM geo WHERE area IS NOT NULL AND result <> 'draw'
), r AS (
  SELECT line_no AS draw_line_no, area AS draw_area FROM geo WHERE area IS NOT NULL AND result = 'draw'
), ranked AS (
  SELECT l.line_no, l.result, l.area, r.draw_line_no, r.draw_area,
         row_number() OVER (PARTITION BY l.line_no ORDER BY abs(l.area - r.draw_area), r.draw_line_no) AS rk
  FROM l LEFT JOIN r ON true
)
SELECT line_no, result, area, draw_line_no, draw_area, abs(area - draw_area) AS gap FROM ranked WHERE rk = 1
