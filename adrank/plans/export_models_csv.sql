-- Both stores as one table, the other model's columns null.
SELECT 'top_ctr' AS model, date, advertiser_id, product_id, click, impression, ctr, NULL::BIGINT AS count
FROM top_ctr_store
UNION ALL
SELECT 'top_product', date, advertiser_id, product_id, NULL, NULL, NULL, count FROM top_product_store
