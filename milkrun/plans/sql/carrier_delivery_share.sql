-- Deliveries and volume per carrier with their shares; deliveries without a carrier are one group.
WITH sums AS (
  SELECT dc.carrier_id, COUNT(*) AS deliveries, CAST(SUM(d.volume) AS DECIMAL(22,0)) AS volume
  FROM delivery d LEFT JOIN delivery_carrier dc USING (delivery_id) GROUP BY 1
)
SELECT carrier_id, carrier_name, deliveries, volume,
       CAST(deliveries AS DOUBLE) / (SELECT SUM(deliveries) FROM sums) AS delivery_share,
       CAST(volume AS DOUBLE) / NULLIF(CAST((SELECT SUM(volume) FROM sums) AS DOUBLE), 0) AS volume_share
FROM sums LEFT JOIN carrier USING (carrier_id)
