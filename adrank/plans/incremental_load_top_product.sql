-- The view store after one load today: new dates up to yesterday appended, old dates expired.
WITH computed AS (
WITH usable AS (
    SELECT advertiser_id, product_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM product_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
counts AS (
    SELECT d AS date, advertiser_id, product_id, count(*) AS count
    FROM usable WHERE d IS NOT NULL
    GROUP BY d, advertiser_id, product_id
)
SELECT * FROM counts
QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY count DESC, product_id) <= 20
),
mark AS (SELECT coalesce(max(date), DATE '2024-04-01') AS m FROM top_product_store),
after_load AS (
    SELECT * FROM top_product_store
    UNION ALL
    SELECT * FROM computed WHERE date > (SELECT m FROM mark) AND date <= current_date - 1
)
SELECT * FROM after_load WHERE date > current_date - 8
