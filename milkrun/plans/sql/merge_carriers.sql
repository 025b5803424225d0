-- The carrier of every delivery once carriers with equal normalised names are one.
WITH named AS (
  SELECT carrier_id, lower(regexp_replace(regexp_replace(carrier_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name FROM carrier
),
moved AS (
  SELECT carrier_id, MIN(carrier_id) OVER (PARTITION BY name) AS survivor FROM named WHERE name <> ''
)
SELECT d.delivery_id, COALESCE(m.survivor, d.carrier_id) AS carrier_id
FROM delivery_carrier d LEFT JOIN moved m ON m.carrier_id = d.carrier_id
