-- Missing weights filled with the mean weight of the same type and unit (NULL matching NULL).
WITH g AS (SELECT shipmentType, weightUnits, avg(CAST(weight AS DOUBLE)) AS m FROM shipments GROUP BY shipmentType, weightUnits)
SELECT s.shipmentIdentifier, s.shipmentType, s.weightUnits, s.weight,
       COALESCE(CAST(s.weight AS DOUBLE), g.m) AS weight_filled, (s.weight IS NULL AND g.m IS NOT NULL) AS imputed
FROM shipments s LEFT JOIN g
  ON s.shipmentType IS NOT DISTINCT FROM g.shipmentType AND s.weightUnits IS NOT DISTINCT FROM g.weightUnits
