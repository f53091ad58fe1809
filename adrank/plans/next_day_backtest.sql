-- Each list's next-day clicks and views, in all and on its products.
WITH lists AS (
    SELECT 'top_ctr' AS model, date, advertiser_id, product_id FROM (<<top_ctr>>)
    UNION ALL
    SELECT 'top_product', date, advertiser_id, product_id FROM (<<top_product>>)
),
clicked AS (SELECT date - 1 AS date, advertiser_id, product_id, click FROM (<<daily_product_ctr>>)),
viewed AS (SELECT date - 1 AS date, advertiser_id, product_id, count FROM (<<daily_product_view_counts>>))
SELECT model, date, advertiser_id, count(*) AS listed,
       coalesce((SELECT sum(click) FROM clicked c WHERE c.date = l.date AND c.advertiser_id = l.advertiser_id), 0)::BIGINT AS clicks,
       coalesce(sum(click), 0)::BIGINT AS listed_clicks,
       coalesce((SELECT sum(count) FROM viewed v WHERE v.date = l.date AND v.advertiser_id = l.advertiser_id), 0)::BIGINT AS views,
       coalesce(sum(count), 0)::BIGINT AS listed_views
FROM lists l
LEFT JOIN clicked USING (date, advertiser_id, product_id)
LEFT JOIN viewed USING (date, advertiser_id, product_id)
WHERE date IN (SELECT date FROM clicked UNION SELECT date FROM viewed)
GROUP BY model, date, advertiser_id
