-- Shipment fact from the raw feed: status, line count, weight and eight full-calendar date keys.
WITH bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedShipDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(plannedShipDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(CAST(dateCreated AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(requestedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(committedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(actualShipDate AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(estimatedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(predictedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(actualTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT startDate FROM supply_plans
  ) WHERE d IS NOT NULL),
full_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fullDate FROM bounds WHERE lo IS NOT NULL),
dim_date_full AS (SELECT CAST(row_number() OVER (ORDER BY fullDate) AS BIGINT) AS dateKey, fullDate FROM full_days),
dim_organization AS (SELECT CAST(row_number() OVER (ORDER BY organizationIdentifier) AS BIGINT) AS organizationKey, organizationIdentifier FROM organizations),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier FROM locations),
shipment_times AS (
  SELECT * REPLACE (CAST(dateCreated AS TIMESTAMP) AS dateCreated, CAST(requestedTimeOfArrival AS TIMESTAMP) AS requestedTimeOfArrival, CAST(committedTimeOfArrival AS TIMESTAMP) AS committedTimeOfArrival, CAST(actualShipDate AS TIMESTAMP) AS actualShipDate, CAST(estimatedTimeOfArrival AS TIMESTAMP) AS estimatedTimeOfArrival, CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS revisedEstimatedTimeOfArrival, CAST(predictedTimeOfArrival AS TIMESTAMP) AS predictedTimeOfArrival, CAST(actualTimeOfArrival AS TIMESTAMP) AS actualTimeOfArrival)
  FROM shipments
),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY shipmentIdentifier) AS BIGINT) AS shipmentKey, * FROM shipment_times)
SELECT n.shipmentKey, n.shipmentIdentifier, n.shipmentType, n.status,
       v.organizationKey AS vendorOrgKey, b.organizationKey AS buyerOrgKey, c.organizationKey AS carrierOrgKey,
       lf.locationKey AS shipFromLocKey, lt.locationKey AS shipToLocKey,
       d0.dateKey AS dateCreatedKey,
       d1.dateKey AS requestedArrivalKey,
       d2.dateKey AS committedArrivalKey,
       d3.dateKey AS actualShipDateKey,
       d4.dateKey AS estimatedArrivalKey,
       d5.dateKey AS revisedArrivalKey,
       d6.dateKey AS predictedArrivalKey,
       d7.dateKey AS actualArrivalKey,
       n.lineCount, n.weight, n.weightUnits
FROM numbered n
LEFT JOIN dim_organization v ON n.vendorOrganizationIdentifier = v.organizationIdentifier
LEFT JOIN dim_organization b ON n.buyerOrganizationIdentifier = b.organizationIdentifier
LEFT JOIN dim_organization c ON n.carrierOrganizationIdentifier = c.organizationIdentifier
LEFT JOIN dim_location lf ON n.shipFromLocationIdentifier = lf.locationIdentifier
LEFT JOIN dim_location lt ON n.shipToLocationIdentifier = lt.locationIdentifier
LEFT JOIN dim_date_full d0 ON CAST(n.dateCreated AS DATE) = d0.fullDate
LEFT JOIN dim_date_full d1 ON CAST(n.requestedTimeOfArrival AS DATE) = d1.fullDate
LEFT JOIN dim_date_full d2 ON CAST(n.committedTimeOfArrival AS DATE) = d2.fullDate
LEFT JOIN dim_date_full d3 ON CAST(n.actualShipDate AS DATE) = d3.fullDate
LEFT JOIN dim_date_full d4 ON CAST(n.estimatedTimeOfArrival AS DATE) = d4.fullDate
LEFT JOIN dim_date_full d5 ON CAST(n.revisedEstimatedTimeOfArrival AS DATE) = d5.fullDate
LEFT JOIN dim_date_full d6 ON CAST(n.predictedTimeOfArrival AS DATE) = d6.fullDate
LEFT JOIN dim_date_full d7 ON CAST(n.actualTimeOfArrival AS DATE) = d7.fullDate
