-- Impressions, clicks, views and products touched per listed advertiser and date.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, product_id, type, date FROM ads_views
    UNION ALL SELECT 'product_views', advertiser_id, product_id, NULL, date FROM product_views
),
used AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM logs
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
)
SELECT d AS date, advertiser_id,
       count(*) FILTER (WHERE source = 'ads_views' AND type = 'impression') AS impressions,
       count(*) FILTER (WHERE source = 'ads_views' AND type = 'click') AS clicks,
       count(*) FILTER (WHERE source = 'product_views') AS views,
       count(DISTINCT product_id) FILTER (WHERE source = 'ads_views') AS products_shown,
       count(DISTINCT product_id) FILTER (WHERE source = 'product_views') AS products_viewed
FROM used WHERE d IS NOT NULL GROUP BY d, advertiser_id
