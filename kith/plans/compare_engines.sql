-- Hadoop and linux mean times side by side per dataset, with their ratio.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
t AS (SELECT * FROM r WHERE elapsed_ms IS NOT NULL),
m AS (
    SELECT dataset,
           CAST(sum(elapsed_ms) FILTER (WHERE engine = 'hadoop') AS DOUBLE) / nullif(count(*) FILTER (WHERE engine = 'hadoop'), 0) AS hadoop_ms,
           CAST(sum(elapsed_ms) FILTER (WHERE engine = 'linux') AS DOUBLE) / nullif(count(*) FILTER (WHERE engine = 'linux'), 0) AS linux_ms,
           CAST(sum(elapsed_ms) FILTER (WHERE engine = 'spark') AS DOUBLE) / nullif(count(*) FILTER (WHERE engine = 'spark'), 0) AS spark_ms
    FROM t GROUP BY dataset
)
SELECT dataset, hadoop_ms AS first_ms, linux_ms AS second_ms, hadoop_ms / nullif(linux_ms, 0) AS ratio
FROM m WHERE hadoop_ms IS NOT NULL OR linux_ms IS NOT NULL
