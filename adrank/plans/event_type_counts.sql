-- Listed advertisers' ad events per date, product and type as logged.
WITH usable AS (
    SELECT advertiser_id, product_id, type,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM ads_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
)
SELECT d AS date, advertiser_id, product_id, type, count(*) AS count
FROM usable WHERE d IS NOT NULL
GROUP BY d, advertiser_id, product_id, type
