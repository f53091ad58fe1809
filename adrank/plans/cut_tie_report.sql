-- Advertiser-days with more than 20 CTR candidates: the 20th CTR and how many tie with it.
WITH usable AS (
    SELECT advertiser_id, product_id, type,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM ads_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
),
counts AS (
    SELECT d AS date, advertiser_id, product_id,
           count(*) FILTER (WHERE type = 'click') AS click,
           count(*) FILTER (WHERE type = 'impression') AS impression
    FROM usable WHERE d IS NOT NULL GROUP BY d, advertiser_id, product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC NULLS LAST, product_id) AS pos,
           count(*) OVER (PARTITION BY date, advertiser_id) AS candidates
    FROM (SELECT *, CASE WHEN impression > 0 THEN click::DOUBLE / impression
                         WHEN click > 0 THEN 'infinity'::DOUBLE END AS ctr FROM counts)
),
cut AS (SELECT date, advertiser_id, candidates, ctr AS cut_ctr FROM ranked WHERE pos = 20 AND candidates > 20)
SELECT c.date, c.advertiser_id, c.candidates, c.cut_ctr,
       count(*) AS tied, count(*) FILTER (WHERE r.pos <= 20) AS kept_tied
FROM cut c JOIN ranked r ON r.date = c.date AND r.advertiser_id = c.advertiser_id
                        AND r.ctr IS NOT DISTINCT FROM c.cut_ctr
GROUP BY c.date, c.advertiser_id, c.candidates, c.cut_ctr
