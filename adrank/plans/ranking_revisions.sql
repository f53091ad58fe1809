-- Every change of a ranking row from one day's delivery to the next, from full recounts after each day.
WITH ads AS (
    SELECT logged_at::DATE AS delivered, advertiser_id, product_id, type,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
    FROM ads_views
    WHERE product_id IS NOT NULL AND type IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
views AS (
    SELECT logged_at::DATE AS delivered, advertiser_id, product_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
    FROM product_views
    WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
days AS (SELECT unnest(generate_series(DATE '2024-04-01', DATE '2024-07-31', INTERVAL 1 DAY))::DATE AS day),
so_far AS (
    SELECT 'top_ctr' AS model, day, date, advertiser_id, product_id, count(*) FILTER (WHERE type = 'click') AS click,
           count(*) FILTER (WHERE type = 'impression') AS impression, NULL::BIGINT AS count
    FROM days JOIN ads ON delivered <= day WHERE date IS NOT NULL GROUP BY day, date, advertiser_id, product_id
    UNION ALL
    SELECT 'top_product', day, date, advertiser_id, product_id, NULL, NULL, count(*)
    FROM days JOIN views ON delivered <= day WHERE date IS NOT NULL GROUP BY day, date, advertiser_id, product_id
),
scored AS (
    SELECT *, CASE WHEN impression > 0 THEN click::DOUBLE / impression
                   WHEN click > 0 THEN 'infinity'::DOUBLE END AS ctr
    FROM so_far
),
lists AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY model, day, date, advertiser_id
                               ORDER BY ctr DESC NULLS LAST, count DESC, product_id) <= 20
),
before AS (SELECT * REPLACE (day + 1 AS day) FROM lists)
SELECT model, day::DATE AS delivered, date, advertiser_id, product_id,
       CASE WHEN b.model IS NULL THEN 'added' WHEN l.model IS NULL THEN 'removed' ELSE 'changed' END AS change,
       l.click, l.impression, l.ctr, l.count
FROM lists l FULL JOIN before b USING (model, day, date, advertiser_id, product_id)
WHERE day <= DATE '2024-07-31'
  AND (b.model IS NULL OR l.model IS NULL OR l.click <> b.click OR l.impression <> b.impression OR l.count <> b.count)
