-- Both stores' lists over the eight days before today, per advertiser.
SELECT DISTINCT advertiser_id, 'top_ctr' AS model, date, product_id FROM top_ctr_store
WHERE date BETWEEN current_date - 8 AND current_date - 1
UNION
SELECT DISTINCT advertiser_id, 'top_product', date, product_id FROM top_product_store
WHERE date BETWEEN current_date - 8 AND current_date - 1
