-- Carrier names that coincide once trimmed, white-space-collapsed and lower-cased.
WITH a AS (SELECT carrier_id, COUNT(*) AS n FROM carrier_alias GROUP BY 1),
c AS (
  SELECT lower(regexp_replace(regexp_replace(carrier_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name,
         carrier_id, carrier_name, COALESCE(a.n, 0) AS n
  FROM carrier LEFT JOIN a USING (carrier_id)
)
SELECT name, list(DISTINCT carrier_id ORDER BY carrier_id) AS ids,
       list(DISTINCT carrier_name ORDER BY carrier_name) AS spellings, CAST(SUM(n) AS BIGINT) AS aliases
FROM c GROUP BY name HAVING COUNT(DISTINCT carrier_id) >= 2
