-- Whether each listed advertiser has a row on each store's latest date.
SELECT a.advertiser_id,
       a.advertiser_id IN (SELECT advertiser_id FROM top_ctr_store
                           WHERE date = (SELECT max(date) FROM top_ctr_store)) AS in_top_ctr,
       a.advertiser_id IN (SELECT advertiser_id FROM top_product_store
                           WHERE date = (SELECT max(date) FROM top_product_store)) AS in_top_product
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) a
