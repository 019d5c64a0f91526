WITH l AS (
  SELECT line_no, line,
    regexp_matches(line, '(?i)^\s*value\s+\$?([A-Za-z0-9_]+)') AS is_start,
    lower(regexp_extract(line, '(?i)^\s*value\s+\$?([A-Za-z0-9_]+)', 1)) AS fmt,
    contains(regexp_replace(regexp_replace(line, '''(?:[^'']|'''')*''', '', 'g'), '/\*.*?\*/', '', 'g'), ';') AS has_semi
  FROM code_labels
), w AS (
  SELECT *,
    max(CASE WHEN is_start THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_no,
    max(CASE WHEN has_semi AND NOT is_start THEN line_no END)
      OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_term
  FROM l
), e AS (
  SELECT w.*, b.fmt AS block_fmt FROM w JOIN l b ON b.line_no = w.block_no
  WHERE NOT w.is_start AND (w.last_term IS NULL OR w.last_term < w.block_no)
    AND regexp_matches(w.line, '^\s*(?:''([^'']*)''|([^\s='']+))\s*=\s*''((?:[^'']|'''')*)''')
)
SELECT block_fmt AS format,
  trim(CASE WHEN regexp_matches(line, '^\s*''')
            THEN regexp_extract(line, '^\s*(?:''([^'']*)''|([^\s='']+))\s*=\s*''((?:[^'']|'''')*)''', 1)
            ELSE regexp_extract(line, '^\s*(?:''([^'']*)''|([^\s='']+))\s*=\s*''((?:[^'']|'''')*)''', 2) END) AS code,
  replace(rtrim(regexp_extract(line, '^\s*(?:''([^'']*)''|([^\s='']+))\s*=\s*''((?:[^'']|'''')*)''', 3), ' '), '''''', '''') AS label,
  CASE WHEN starts_with(label, 'INVALID:') THEN 'invalid'
       WHEN starts_with(label, 'Collapsed') THEN 'collapsed'
       WHEN starts_with(label, 'No Country Code') OR starts_with(label, 'No PORT Code') THEN 'no_code'
       ELSE 'valid' END AS status
FROM e
