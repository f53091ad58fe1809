-- Per log and date: rows, rows logged at or after 16:00 the next day, and the worst delay.
WITH logs AS (
    SELECT 'ads_views' AS source, date, logged_at FROM ads_views
    UNION ALL SELECT 'product_views', date, logged_at FROM product_views
),
used AS (
    SELECT source, d, logged_at, (d + 1)::TIMESTAMP + INTERVAL 16 HOUR AS run
    FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d FROM logs)
    WHERE d IS NOT NULL
)
SELECT source, d AS date, count(*) AS rows,
       count(*) FILTER (WHERE logged_at >= run) AS late_rows,
       max(epoch_us(logged_at) - epoch_us(run)) FILTER (WHERE logged_at >= run) / 3600000000.0 AS max_delay_hours
FROM used GROUP BY source, d
