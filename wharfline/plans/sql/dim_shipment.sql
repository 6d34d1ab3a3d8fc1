-- dim_shipment: silver shipments numbered, with organization, location and order-day keys.
WITH order_days AS (
  SELECT DISTINCT d AS fullDate FROM (
    SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedShipDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(plannedShipDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) FROM purchase_orders
  ) WHERE d IS NOT NULL
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY fullDate) AS BIGINT) AS dateKey, fullDate FROM order_days
),
dim_organization AS (SELECT CAST(row_number() OVER (ORDER BY organizationIdentifier) AS BIGINT) AS organizationKey, organizationIdentifier, name FROM organizations),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier, locationName FROM locations),
s AS (
  SELECT shipmentIdentifier, shipmentType, shipFromLocationIdentifier, shipToLocationIdentifier,
         vendorOrganizationIdentifier, buyerOrganizationIdentifier, carrierOrganizationIdentifier,
         CAST(dateCreated AS TIMESTAMP) AS dateCreated,
         CAST(requestedTimeOfArrival AS TIMESTAMP) AS requestedTimeOfArrival,
         CAST(committedTimeOfArrival AS TIMESTAMP) AS committedTimeOfArrival,
         CAST(actualShipDate AS TIMESTAMP) AS actualShipDate,
         CAST(estimatedTimeOfArrival AS TIMESTAMP) AS estimatedTimeOfArrival,
         COALESCE(CAST(predictedTimeOfArrival AS TIMESTAMP), TIMESTAMP '1970-01-01 00:00:00') AS predictedTimeOfArrival,
         COALESCE(CAST(actualTimeOfArrival AS TIMESTAMP), TIMESTAMP '1970-01-01 00:00:00') AS actualTimeOfArrival,
         COALESCE(currentLocationCoordinates, 'Unknown') AS currentLocationCoordinates,
         COALESCE(currentRegion, 'Unknown') AS currentRegion,
         transportMode, parcelTrackingNumber, sourceLink
  FROM shipments
),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY shipmentIdentifier) AS BIGINT) AS shipmentKey, * FROM s)
SELECT n.shipmentKey, n.shipmentIdentifier, n.shipmentType,
       v.organizationKey AS vendorOrgKey, b.organizationKey AS buyerOrgKey, c.organizationKey AS carrierOrgKey,
       lf.locationKey AS shipFromLocKey, lt.locationKey AS shipToLocKey,
       d1.dateKey AS dateCreatedKey, d2.dateKey AS requestedArrivalKey, d3.dateKey AS committedArrivalKey,
       d4.dateKey AS actualShipDateKey, d5.dateKey AS estimatedArrivalKey, d6.dateKey AS predictedArrivalKey,
       d7.dateKey AS actualArrivalKey,
       n.currentLocationCoordinates, n.currentRegion, n.transportMode, n.parcelTrackingNumber, n.sourceLink
FROM numbered n
LEFT JOIN dim_organization v ON n.vendorOrganizationIdentifier = v.organizationIdentifier
LEFT JOIN dim_organization b ON n.buyerOrganizationIdentifier = b.organizationIdentifier
LEFT JOIN dim_organization c ON n.carrierOrganizationIdentifier = c.organizationIdentifier
LEFT JOIN dim_location lf ON n.shipFromLocationIdentifier = lf.locationIdentifier
LEFT JOIN dim_location lt ON n.shipToLocationIdentifier = lt.locationIdentifier
LEFT JOIN dim_date d1 ON CAST(n.dateCreated AS DATE) = d1.fullDate
LEFT JOIN dim_date d2 ON CAST(n.requestedTimeOfArrival AS DATE) = d2.fullDate
LEFT JOIN dim_date d3 ON CAST(n.committedTimeOfArrival AS DATE) = d3.fullDate
LEFT JOIN dim_date d4 ON CAST(n.actualShipDate AS DATE) = d4.fullDate
LEFT JOIN dim_date d5 ON CAST(n.estimatedTimeOfArrival AS DATE) = d5.fullDate
LEFT JOIN dim_date d6 ON CAST(n.predictedTimeOfArrival AS DATE) = d6.fullDate
LEFT JOIN dim_date d7 ON CAST(n.actualTimeOfArrival AS DATE) = d7.fullDate
