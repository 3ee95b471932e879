-- Mean run time per dataset and engine beside the dataset's lines and single-space tokens.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
m AS (
    SELECT dataset, engine, count(*) AS runs, CAST(sum(elapsed_ms) AS DOUBLE) / count(*) AS mean_ms
    FROM r WHERE elapsed_ms IS NOT NULL GROUP BY dataset, engine
),
l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
sizes AS (
    SELECT dataset, count(*) AS lines, sum(len(regexp_split_to_array(line, '\r\n|[ \r\n]'))) AS tokens
    FROM l GROUP BY dataset
)
SELECT m.dataset, m.engine, m.runs, CAST(s.lines AS BIGINT) AS lines, CAST(s.tokens AS BIGINT) AS tokens, m.mean_ms,
       m.mean_ms * 1000 / nullif(s.tokens, 0) AS ms_per_1k_tokens
FROM m LEFT JOIN sizes s USING (dataset)
