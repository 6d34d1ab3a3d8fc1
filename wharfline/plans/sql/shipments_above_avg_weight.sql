-- Shipments heavier than the mean weight of their type and unit.
WITH s AS (SELECT * FROM shipments WHERE shipmentType IS NOT NULL AND weightUnits IS NOT NULL),
g AS (SELECT shipmentType, weightUnits, avg(CAST(weight AS DOUBLE)) AS m FROM s GROUP BY ALL)
SELECT s.shipmentIdentifier, s.shipmentType, s.weight, s.weightUnits
FROM s JOIN g USING (shipmentType, weightUnits) WHERE CAST(s.weight AS DOUBLE) > g.m
