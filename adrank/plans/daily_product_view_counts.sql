-- View counts of every listed advertiser's product and date, ranked within the advertiser-day.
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
SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY count DESC, product_id)::INTEGER AS position
FROM counts
