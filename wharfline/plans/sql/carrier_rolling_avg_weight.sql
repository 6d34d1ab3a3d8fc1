-- Three-row rolling mean weight of carrier CARR-001 per weight unit by creation day.
WITH r AS (
  SELECT shipmentIdentifier, CAST(CAST(dateCreated AS TIMESTAMP) AS DATE) AS fullDate, weight, weightUnits
  FROM shipments WHERE carrierOrganizationIdentifier = 'CARR-001' AND dateCreated IS NOT NULL
)
SELECT shipmentIdentifier, fullDate, weight, weightUnits,
       avg(CAST(weight AS DOUBLE)) OVER (PARTITION BY weightUnits ORDER BY fullDate, shipmentIdentifier ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg_weight
FROM r
