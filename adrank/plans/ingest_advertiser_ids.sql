-- Distinct listed ids, compared exactly, with how often each is listed.
SELECT advertiser_id, count(*) AS listed FROM advertiser_ids
WHERE advertiser_id IS NOT NULL GROUP BY advertiser_id
