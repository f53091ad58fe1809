-- Products both stores list for the same advertiser and date, with both scores.
SELECT c.date, c.advertiser_id, c.product_id, c.click, c.impression, c.ctr, p.count
FROM top_ctr_store c JOIN top_product_store p USING (date, advertiser_id, product_id)
