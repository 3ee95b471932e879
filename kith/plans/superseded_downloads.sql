-- Downloads that are not their dataset's latest, with copies, total size and the latest's keys.
WITH k AS (
    SELECT regexp_extract(url, '[^/]*$') AS dataset, url, fetched_at, octet_length(content) AS b
    FROM book_files
),
d AS (
    SELECT dataset, url, fetched_at, count(*) AS copies, sum(b) AS bytes FROM k GROUP BY dataset, url, fetched_at
),
latest AS (
    SELECT dataset, max_by(url, (fetched_at, url)) AS latest_url, max_by(fetched_at, (fetched_at, url)) AS latest_fetched_at
    FROM k GROUP BY dataset
)
SELECT d.dataset, d.url, d.fetched_at, CAST(d.copies AS BIGINT) AS copies, CAST(d.bytes AS BIGINT) AS bytes,
       latest.latest_url, latest.latest_fetched_at
FROM d JOIN latest USING (dataset)
WHERE NOT (d.url = latest.latest_url AND d.fetched_at IS NOT DISTINCT FROM latest.latest_fetched_at)
