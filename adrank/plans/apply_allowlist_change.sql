-- Both stores without unlisted advertisers, and with computed lists where a listed one has no row on a stored date.
SELECT 'top_ctr' AS model, date, advertiser_id, product_id, click, impression, ctr, NULL::BIGINT AS count
FROM top_ctr_store WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
UNION ALL
SELECT 'top_ctr', date, advertiser_id, product_id, click, impression, ctr, NULL FROM (<<top_ctr>>) c
WHERE date IN (SELECT date FROM top_ctr_store)
  AND NOT EXISTS (SELECT 1 FROM top_ctr_store s WHERE s.date = c.date AND s.advertiser_id = c.advertiser_id)
UNION ALL
SELECT 'top_product', date, advertiser_id, product_id, NULL, NULL, NULL, count
FROM top_product_store WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
UNION ALL
SELECT 'top_product', date, advertiser_id, product_id, NULL, NULL, NULL, count FROM (<<top_product>>) c
WHERE date IN (SELECT date FROM top_product_store)
  AND NOT EXISTS (SELECT 1 FROM top_product_store s WHERE s.date = c.date AND s.advertiser_id = c.advertiser_id)
