-- Rows, distinct rows and exact repeats per log and arrival day.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, logged_at FROM ads_views
    UNION ALL SELECT 'product_views', advertiser_id, product_id, NULL, date, logged_at FROM product_views
),
per_row AS (
    SELECT source, logged_at::DATE AS logged_day, count(*) AS copies
    FROM logs GROUP BY source, advertiser_id, product_id, type, date, logged_at
)
SELECT source, logged_day, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM per_row GROUP BY source, logged_day
