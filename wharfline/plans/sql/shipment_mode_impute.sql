-- Missing transport modes filled with the type's most frequent mode, smallest on a tie.
WITH c AS (
  SELECT shipmentType, transportMode, count(*) AS n FROM shipments WHERE transportMode IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT shipmentType, transportMode AS mode FROM c
  QUALIFY row_number() OVER (PARTITION BY shipmentType ORDER BY n DESC, transportMode) = 1
)
SELECT s.shipmentIdentifier, s.shipmentType, s.transportMode, COALESCE(s.transportMode, m.mode) AS mode_filled,
       (s.transportMode IS NULL AND m.mode IS NOT NULL) AS imputed
FROM shipments s LEFT JOIN m ON s.shipmentType IS NOT DISTINCT FROM m.shipmentType
