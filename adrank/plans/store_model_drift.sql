-- Stored lists against the lists the logs give now, on the stored dates.
WITH ads AS (
    SELECT advertiser_id, product_id, type,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM ads_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
ctr_counts AS (
    SELECT d AS date, advertiser_id, product_id,
           count(*) FILTER (WHERE type = 'click') AS click,
           count(*) FILTER (WHERE type = 'impression') AS impression
    FROM ads WHERE d IS NOT NULL GROUP BY d, advertiser_id, product_id
),
ctr_now AS (
    SELECT date, advertiser_id, product_id FROM (
        SELECT *, CASE WHEN impression > 0 THEN click::DOUBLE / impression
                       WHEN click > 0 THEN 'infinity'::DOUBLE END AS ctr FROM ctr_counts)
    QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC NULLS LAST, product_id) <= 20
),
views AS (
    SELECT advertiser_id, product_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM product_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
view_counts AS (
    SELECT d AS date, advertiser_id, product_id, count(*) AS count
    FROM views WHERE d IS NOT NULL GROUP BY d, advertiser_id, product_id
),
product_now AS (
    SELECT date, advertiser_id, product_id FROM view_counts
    QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY count DESC, product_id) <= 20
),
labelled AS (
    SELECT 'top_ctr' AS model, date, advertiser_id, product_id, true AS stored, false AS computed FROM top_ctr_store
    UNION ALL
    SELECT 'top_ctr', date, advertiser_id, product_id, false, true FROM ctr_now
    WHERE date IN (SELECT date FROM top_ctr_store)
    UNION ALL
    SELECT 'top_product', date, advertiser_id, product_id, true, false FROM top_product_store
    UNION ALL
    SELECT 'top_product', date, advertiser_id, product_id, false, true FROM product_now
    WHERE date IN (SELECT date FROM top_product_store)
),
per_product AS (
    SELECT model, date, advertiser_id, product_id, bool_or(stored) AS stored, bool_or(computed) AS computed
    FROM labelled GROUP BY model, date, advertiser_id, product_id
)
SELECT model, date, advertiser_id,
       count(*) FILTER (WHERE stored AND computed) AS shared,
       count(*) FILTER (WHERE stored AND NOT computed) AS stored_only,
       count(*) FILTER (WHERE computed AND NOT stored) AS computed_only
FROM per_product GROUP BY model, date, advertiser_id
