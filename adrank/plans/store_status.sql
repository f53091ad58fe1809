-- Latest date, dates, rows and advertisers of each store.
SELECT 'top_ctr' AS model, max(date) AS latest_date, count(DISTINCT date) AS dates,
       count(*) AS rows, count(DISTINCT advertiser_id) AS advertisers FROM top_ctr_store
UNION ALL
SELECT 'top_product', max(date), count(DISTINCT date), count(*), count(DISTINCT advertiser_id)
FROM top_product_store
