-- Both stores' lists of the eight days before today, for the smallest advertiser with one.
WITH recent AS (
    SELECT 'top_ctr' AS model, advertiser_id, date, product_id FROM top_ctr_store
    UNION
    SELECT 'top_product', advertiser_id, date, product_id FROM top_product_store
)
SELECT model, date, product_id FROM recent
WHERE date BETWEEN current_date - 8 AND current_date - 1
  AND advertiser_id = (SELECT min(advertiser_id) FROM recent WHERE date BETWEEN current_date - 8 AND current_date - 1)
