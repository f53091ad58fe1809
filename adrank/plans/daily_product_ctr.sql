-- Clicks, impressions and CTR of every listed advertiser's product and date, before the cut.
WITH usable AS (
    SELECT advertiser_id, product_id, type,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM ads_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
counts AS (
    SELECT d AS date, advertiser_id, product_id,
           count(*) FILTER (WHERE type = 'click') AS click,
           count(*) FILTER (WHERE type = 'impression') AS impression
    FROM usable WHERE d IS NOT NULL
    GROUP BY d, advertiser_id, product_id
)
SELECT *, CASE WHEN impression > 0 THEN click::DOUBLE / impression
               WHEN click > 0 THEN 'infinity'::DOUBLE END AS ctr
FROM counts
