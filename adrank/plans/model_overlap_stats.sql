-- Share of products both stores list per advertiser and date, over 20, as two-decimal text.
SELECT c.advertiser_id, c.date,
       printf('%.2f', round(count(*)::DECIMAL(20,0) / 20, 2)) AS coincidence_pctg
FROM top_ctr_store c
JOIN top_product_store p USING (date, advertiser_id, product_id)
GROUP BY c.advertiser_id, c.date
