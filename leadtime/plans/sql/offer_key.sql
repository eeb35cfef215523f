-- Offer key of every distinct item and variant pair.
SELECT item_guid, item_charac_guid, item_guid || '#' || item_charac_guid AS Offer
FROM (SELECT DISTINCT item_guid, item_charac_guid FROM receipt_history)
