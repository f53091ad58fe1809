-- Both rankings over the seven days up to each date.
WITH clicks AS (SELECT date, advertiser_id, product_id, click, impression FROM (<<daily_product_ctr>>)),
views AS (SELECT date, advertiser_id, product_id, count FROM (<<daily_product_view_counts>>)),
week_clicks AS (
    SELECT d.date, advertiser_id, product_id, sum(click)::BIGINT AS click, sum(impression)::BIGINT AS impression
    FROM (SELECT DISTINCT date FROM clicks) d JOIN clicks c ON c.date BETWEEN d.date - 6 AND d.date
    GROUP BY ALL
),
week_views AS (
    SELECT d.date, advertiser_id, product_id, sum(count)::BIGINT AS count
    FROM (SELECT DISTINCT date FROM views) d JOIN views v ON v.date BETWEEN d.date - 6 AND d.date
    GROUP BY d.date, advertiser_id, product_id
),
scored AS (
    SELECT *, CASE WHEN impression > 0 THEN click::DOUBLE / impression
                   WHEN click > 0 THEN 'infinity'::DOUBLE END AS ctr
    FROM week_clicks
)
SELECT 'top_ctr' AS model, date, advertiser_id, product_id, click, impression, ctr, NULL::BIGINT AS count
FROM (SELECT * FROM scored
      QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC NULLS LAST, product_id) <= 20)
UNION ALL
SELECT 'top_product', date, advertiser_id, product_id, NULL, NULL, NULL, count
FROM (SELECT * FROM week_views
      QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY count DESC, product_id) <= 20)
