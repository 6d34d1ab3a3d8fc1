-- Every shipment with the names, days and order measures that reports ask for; only days of orders count.
WITH days AS (
  SELECT DISTINCT CAST(unnest([createdDate, requestedShipDate, requestedDeliveryDate, plannedShipDate, plannedDeliveryDate]) AS DATE) AS d
  FROM purchase_orders
),
s AS (
  SELECT *, CAST(CAST(dateCreated AS TIMESTAMP) AS DATE) AS created, CAST(CAST(committedTimeOfArrival AS TIMESTAMP) AS DATE) AS committed,
         coalesce(CAST(CAST(actualTimeOfArrival AS TIMESTAMP) AS DATE), DATE '1970-01-01') AS arrived
  FROM shipments
)
SELECT s.shipmentIdentifier, s.shipmentType, s.transportMode, coalesce(s.currentRegion, 'Unknown') AS currentRegion,
       v.name AS vendor_name, b.name AS buyer_name, c.name AS carrier_name,
       f.locationName AS ship_from_name, t.locationName AS ship_to_name,
       d1.d AS created_date, d2.d AS committed_date, d3.d AS arrival_date,
       o.quantity, o.quantityUnits, o.totalValue, o.orderValueCurrency
FROM s
LEFT JOIN organizations v ON v.organizationIdentifier = s.vendorOrganizationIdentifier
LEFT JOIN organizations b ON b.organizationIdentifier = s.buyerOrganizationIdentifier
LEFT JOIN organizations c ON c.organizationIdentifier = s.carrierOrganizationIdentifier
LEFT JOIN locations f ON f.locationIdentifier = s.shipFromLocationIdentifier
LEFT JOIN locations t ON t.locationIdentifier = s.shipToLocationIdentifier
LEFT JOIN days d1 ON d1.d = s.created
LEFT JOIN days d2 ON d2.d = s.committed
LEFT JOIN days d3 ON d3.d = s.arrived
LEFT JOIN purchase_orders o ON o.orderIdentifier = s.shipmentIdentifier
