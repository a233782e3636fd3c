WITH f AS (
  SELECT result, min(line_no) AS first_line_no, count(*) AS n FROM krk_positions GROUP BY result
)
SELECT result, first_line_no, n, CAST(row_number() OVER (ORDER BY first_line_no) AS INTEGER) AS appearance_rank FROM f
