-- Name and symbol (second comma field) of every line with a comma, trimmed of white space.
SELECT line_no,
       regexp_replace(split_part(line, ',', 1), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name,
       regexp_replace(split_part(line, ',', 2), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS symbol
FROM watch_lines WHERE strpos(line, ',') > 0
