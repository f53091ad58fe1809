-- Per listed value: entries, stray spaces and exactly matching traffic.
SELECT a.advertiser_id, a.listed,
       regexp_matches(a.advertiser_id, '^\s|\s$') AS padded,
       (SELECT count(*) FROM ads_views v WHERE v.advertiser_id = a.advertiser_id) AS ad_events,
       (SELECT count(*) FROM product_views v WHERE v.advertiser_id = a.advertiser_id) AS views
FROM (SELECT advertiser_id, count(*) AS listed FROM advertiser_ids
      WHERE advertiser_id IS NOT NULL GROUP BY advertiser_id) a
