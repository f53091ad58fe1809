-- Traffic of ids on no list entry: events, views and the valid date range.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, date FROM ads_views
    UNION ALL SELECT 'product_views', advertiser_id, date FROM product_views
)
SELECT advertiser_id,
       count(*) FILTER (WHERE source = 'ads_views') AS ad_events,
       count(*) FILTER (WHERE source = 'product_views') AS views,
       min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS first_date,
       max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS last_date
FROM logs
WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids)
GROUP BY advertiser_id
