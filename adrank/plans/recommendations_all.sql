-- Every advertiser's CTR list on the store's latest date, numbered best first.
SELECT advertiser_id, product_id,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC NULLS LAST, product_id)::INTEGER AS position
FROM top_ctr_store WHERE date = (SELECT max(date) FROM top_ctr_store)
