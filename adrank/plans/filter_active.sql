-- Both logs restricted to listed advertisers, labelled by source.
SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, logged_at
FROM ads_views WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
UNION ALL
SELECT 'product_views', advertiser_id, product_id, NULL, date, logged_at
FROM product_views WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
