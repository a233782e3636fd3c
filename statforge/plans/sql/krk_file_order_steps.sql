WITH g AS (
  SELECT line_no, result, ascii(wking_file) - 96 AS kx, wking_rank AS ky, ascii(wrook_file) - 96 AS rx, wrook_rank AS ry,
         ascii(bking_file) - 96 AS bx, bking_rank AS by_
  FROM krk_positions
), kept AS (
  SELECT line_no, result, abs((rx - kx) * (by_ - ky) - (bx - kx) * (ry - ky)) / 2.0::DOUBLE AS area FROM g
  WHERE result <> 'draw' AND (rx - kx) * (by_ - ky) <> (bx - kx) * (ry - ky)
), steps AS (
  SELECT result, row_number() OVER w AS appearance_rank, CASE WHEN result NOT IN ('zero', 'one') THEN lag(result) OVER w END AS prev_result
  FROM (SELECT result, min(line_no) AS first_line FROM kept GROUP BY result) WINDOW w AS (ORDER BY first_line)
), areas AS (
  SELECT result, area, min(line_no) AS line_no FROM kept GROUP BY result, area
), nearest AS (
  SELECT a.result, a.area, p.area AS target
  FROM areas a JOIN steps s USING (result) JOIN areas p ON p.result = s.prev_result
  QUALIFY row_number() OVER (PARTITION BY a.result, a.area ORDER BY abs(a.area - p.area), p.line_no) = 1
)
SELECT result, appearance_rank::INTEGER AS appearance_rank, prev_result, count(*) AS n, avg(k.area) AS mean_area,
       avg(abs(k.area - target)) AS mean_gap,
       CASE WHEN count(target) > 1 AND var_samp(k.area) > 0 AND var_samp(target) > 0 THEN corr(k.area, target) END AS r
FROM kept k JOIN steps USING (result) LEFT JOIN nearest USING (result, area) GROUP BY result, appearance_rank, prev_result
