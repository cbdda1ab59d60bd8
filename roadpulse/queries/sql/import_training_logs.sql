WITH lines AS (
    SELECT log_id, line_no, regexp_replace(line_text, '\r\z', '') AS line,
           regexp_replace(line, '-?[0-9]+\.[0-9]+(E-?[0-9]+)?', '0.0', 'g') AS shape
    FROM training_logs),
results AS (SELECT * FROM lines WHERE shape IN ('0.0', 'NaN'))
SELECT log_id, line_no,
       (SELECT count(*) + 1 FROM results r
        WHERE r.log_id = l.log_id AND r.line_no < l.line_no)::INT AS block_no,
       try_cast(split_part(line, ',', 1)[2:] AS DOUBLE) AS label,
       try_cast(regexp_extract(line, '\[.*\]') AS DOUBLE[]) AS features,
       (SELECT nullif(arg_min(r.line, r.line_no), 'NaN') FROM results r
        WHERE r.log_id = l.log_id AND r.line_no > l.line_no)::DOUBLE AS accuracy
FROM lines l
WHERE regexp_full_match(shape, '\(0\.0,\[0\.0(,0\.0)*\]\)')
