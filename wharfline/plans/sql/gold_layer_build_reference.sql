-- Rows, rows with a missing key, and blocking rows of every gold table, from the feeds alone.
WITH days AS (
  SELECT DISTINCT CAST(unnest([createdDate, requestedShipDate, requestedDeliveryDate, plannedShipDate, plannedDeliveryDate]) AS DATE) AS d
  FROM purchase_orders
),
known_days AS (SELECT d FROM days WHERE d IS NOT NULL),
plans AS (
  SELECT partNumber IN (SELECT partNumber FROM products) AS part, locationIdentifier IN (SELECT locationIdentifier FROM locations) AS site,
         startDate IN (SELECT d FROM known_days) AS day
  FROM supply_plans
),
moved AS (
  SELECT vendorOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)
         AND buyerOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)
         AND carrierOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)
         AND shipFromLocationIdentifier IN (SELECT locationIdentifier FROM locations)
         AND shipToLocationIdentifier IN (SELECT locationIdentifier FROM locations)
         AND CAST(CAST(dateCreated AS TIMESTAMP) AS DATE) IN (SELECT d FROM known_days)
         AND CAST(CAST(requestedTimeOfArrival AS TIMESTAMP) AS DATE) IN (SELECT d FROM known_days)
         AND CAST(CAST(committedTimeOfArrival AS TIMESTAMP) AS DATE) IN (SELECT d FROM known_days)
         AND CAST(CAST(actualShipDate AS TIMESTAMP) AS DATE) IN (SELECT d FROM known_days)
         AND CAST(CAST(estimatedTimeOfArrival AS TIMESTAMP) AS DATE) IN (SELECT d FROM known_days)
         AND coalesce(CAST(CAST(predictedTimeOfArrival AS TIMESTAMP) AS DATE), DATE '1970-01-01') IN (SELECT d FROM known_days)
         AND coalesce(CAST(CAST(actualTimeOfArrival AS TIMESTAMP) AS DATE), DATE '1970-01-01') IN (SELECT d FROM known_days) AS complete
  FROM shipments
),
ordered AS (
  SELECT vendorOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)
         AND buyerOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)
         AND shipFromLocationIdentifier IN (SELECT locationIdentifier FROM locations)
         AND CASE shipToLocationIdentifier WHEN 'LT-1' THEN 'London Track 1' WHEN 'LT-2' THEN 'London Track 2' ELSE 'Unknown' END
             IN (SELECT locationIdentifier FROM locations)
         AND createdDate IS NOT NULL AND requestedShipDate IS NOT NULL AND requestedDeliveryDate IS NOT NULL
         AND plannedShipDate IS NOT NULL AND plannedDeliveryDate IS NOT NULL AS complete
  FROM purchase_orders
),
stocked AS (
  SELECT partNumber IN (SELECT partNumber FROM products) AND locationIdentifier IN (SELECT locationIdentifier FROM locations) AS complete
  FROM inventory_positions
)
SELECT 'dim_product' AS table_name, count(*) AS row_count, 0::BIGINT AS null_keys, 0::BIGINT AS blocking_rows FROM products
UNION ALL SELECT 'dim_organization', count(*), 0, 0 FROM organizations
UNION ALL SELECT 'dim_location', count(*), 0, 0 FROM locations
UNION ALL SELECT 'dim_date', count(*), 0, 0 FROM known_days
UNION ALL SELECT 'dim_supply_plan', count(*), count(*) FILTER (WHERE (part AND site AND day) IS NOT TRUE), count(*) FILTER (WHERE (part AND site) IS NOT TRUE) FROM plans
UNION ALL SELECT 'dim_shipment', count(*), count(*) FILTER (WHERE complete IS NOT TRUE), 0 FROM moved
UNION ALL SELECT 'fact_order', count(*), count(*) FILTER (WHERE complete IS NOT TRUE), 0 FROM ordered
UNION ALL SELECT 'fact_inventory', count(*), count(*) FILTER (WHERE complete IS NOT TRUE), 0 FROM stocked
