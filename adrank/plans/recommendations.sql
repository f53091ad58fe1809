-- The CTR list, best first, of the smallest advertiser id on the store's latest date.
WITH latest AS (SELECT * FROM top_ctr_store WHERE date = (SELECT max(date) FROM top_ctr_store))
SELECT product_id,
       row_number() OVER (ORDER BY ctr DESC NULLS LAST, product_id)::INTEGER AS position
FROM latest WHERE advertiser_id = (SELECT min(advertiser_id) FROM latest)
