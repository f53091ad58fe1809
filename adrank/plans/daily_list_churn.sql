-- Products entering, leaving and staying in each stored list from one day to the next.
WITH lists AS (
    SELECT 'top_ctr' AS model, advertiser_id, date, product_id FROM top_ctr_store
    UNION ALL SELECT 'top_product', advertiser_id, date, product_id FROM top_product_store
),
dates AS (SELECT DISTINCT model, date FROM lists),
comparable AS (SELECT a.model, a.date FROM dates a JOIN dates b ON a.model = b.model AND b.date = a.date - 1),
pairs AS (
    SELECT model, advertiser_id, date, product_id, true AS now, false AS before FROM lists
    UNION ALL
    SELECT model, advertiser_id, date + 1, product_id, false, true FROM lists
),
per_product AS (
    SELECT p.model, advertiser_id, p.date, product_id, bool_or(now) AS now, bool_or(before) AS before
    FROM pairs p JOIN comparable c ON c.model = p.model AND c.date = p.date
    GROUP BY p.model, advertiser_id, p.date, product_id
)
SELECT model, advertiser_id, date,
       count(*) FILTER (WHERE now AND NOT before) AS entered,
       count(*) FILTER (WHERE before AND NOT now) AS "left",
       count(*) FILTER (WHERE now AND before) AS kept
FROM per_product GROUP BY model, advertiser_id, date
