-- Rows of each log by the first reason the rankings leave them out.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, product_id, type, date FROM ads_views
    UNION ALL
    SELECT 'product_views', advertiser_id, product_id, NULL, date FROM product_views
)
SELECT source,
       CASE WHEN advertiser_id IS NULL THEN 'null_advertiser'
            WHEN product_id IS NULL THEN 'null_product'
            WHEN date IS NULL THEN 'null_date'
            WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
            WHEN advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids) THEN 'inactive'
            WHEN source = 'ads_views' AND type IS NULL THEN 'null_type'
            WHEN source = 'ads_views' AND type NOT IN ('click', 'impression') THEN 'other_type'
            ELSE 'ok' END AS reason,
       count(*) AS rows
FROM logs GROUP BY ALL
