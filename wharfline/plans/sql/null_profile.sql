-- Rows and NULLs of every column of every input table.
SELECT 'products' AS table_name, 'partNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("partNumber") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'productType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("productType") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'categoryCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("categoryCode") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'brandCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("brandCode") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'familyCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("familyCode") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'lineCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("lineCode") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'productSegmentCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("productSegmentCode") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("status") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("value") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'valueCurrency' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("valueCurrency") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'defaultQuantityUnits' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("defaultQuantityUnits") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("name") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'description' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("description") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'plannerCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("plannerCode") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'sourceLink' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sourceLink") AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'organizations' AS table_name, 'organizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("organizationIdentifier") AS BIGINT) AS nulls FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'orgType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orgType") AS BIGINT) AS nulls FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'locationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationIdentifier") AS BIGINT) AS nulls FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("name") AS BIGINT) AS nulls FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'division' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("division") AS BIGINT) AS nulls FROM organizations
UNION ALL
SELECT 'organizations' AS table_name, 'sourceLink' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sourceLink") AS BIGINT) AS nulls FROM organizations
UNION ALL
SELECT 'locations' AS table_name, 'locationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationIdentifier") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'locationType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationType") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'locationName' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationName") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'address1' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("address1") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'address2' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("address2") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("city") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'postalCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("postalCode") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'stateProvince' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("stateProvince") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("country") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'coordinates' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("coordinates") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'includeInCorrelation' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("includeInCorrelation") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'geo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("geo") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'sourceLink' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sourceLink") AS BIGINT) AS nulls FROM locations
UNION ALL
SELECT 'inventory_positions' AS table_name, 'partNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("partNumber") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'locationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationIdentifier") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'inventoryType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("inventoryType") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantity") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'quantityUnits' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantityUnits") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("value") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'valueCurrency' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("valueCurrency") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'reservationOrders' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("reservationOrders") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'daysOfSupply' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("daysOfSupply") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'shelfLife' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shelfLife") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'reorderLevel' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("reorderLevel") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'expectedLeadTime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("expectedLeadTime") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'quantityUpperThreshold' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantityUpperThreshold") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'quantityLowerThreshold' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantityLowerThreshold") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'daysOfSupplyUpperThreshold' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("daysOfSupplyUpperThreshold") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'daysOfSupplyLowerThreshold' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("daysOfSupplyLowerThreshold") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'expiringThreshold' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("expiringThreshold") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'plannerCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("plannerCode") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'velocityCode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("velocityCode") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'inventoryParentType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("inventoryParentType") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'class' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("class") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'inventory_positions' AS table_name, 'segment' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("segment") AS BIGINT) AS nulls FROM inventory_positions
UNION ALL
SELECT 'supply_plans' AS table_name, 'partNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("partNumber") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'locationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationIdentifier") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'startDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("startDate") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'duration' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("duration") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'planParentType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("planParentType") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'planType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("planType") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantity") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'quantityUnits' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantityUnits") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'planningCycle' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("planningCycle") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'source' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("source") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'supply_plans' AS table_name, 'sourceLink' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sourceLink") AS BIGINT) AS nulls FROM supply_plans
UNION ALL
SELECT 'purchase_orders' AS table_name, 'orderIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orderIdentifier") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'orderType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orderType") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'vendorOrganizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("vendorOrganizationIdentifier") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'buyerOrganizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("buyerOrganizationIdentifier") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'shipFromLocationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shipFromLocationIdentifier") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'shipToLocationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shipToLocationIdentifier") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'orderStatus' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orderStatus") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'createdDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("createdDate") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'requestedShipDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("requestedShipDate") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'requestedDeliveryDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("requestedDeliveryDate") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'plannedShipDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("plannedShipDate") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'plannedDeliveryDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("plannedDeliveryDate") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantity") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'quantityUnits' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("quantityUnits") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'totalValue' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("totalValue") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'orderValueCurrency' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orderValueCurrency") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'lineCount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("lineCount") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'totalShippedQuantity' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("totalShippedQuantity") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'exclude' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("exclude") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'sourceLink' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sourceLink") AS BIGINT) AS nulls FROM purchase_orders
UNION ALL
SELECT 'shipments' AS table_name, 'shipmentIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shipmentIdentifier") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipmentType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shipmentType") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipFromLocationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shipFromLocationIdentifier") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipToLocationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("shipToLocationIdentifier") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'vendorOrganizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("vendorOrganizationIdentifier") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'buyerOrganizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("buyerOrganizationIdentifier") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'carrierOrganizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("carrierOrganizationIdentifier") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("status") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'dateCreated' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("dateCreated") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'requestedTimeOfArrival' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("requestedTimeOfArrival") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'committedTimeOfArrival' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("committedTimeOfArrival") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actualShipDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("actualShipDate") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'estimatedTimeOfArrival' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("estimatedTimeOfArrival") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'revisedEstimatedTimeOfArrival' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("revisedEstimatedTimeOfArrival") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'predictedTimeOfArrival' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("predictedTimeOfArrival") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actualTimeOfArrival' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("actualTimeOfArrival") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'lineCount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("lineCount") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'weight' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("weight") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'weightUnits' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("weightUnits") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'currentLocationCoordinates' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("currentLocationCoordinates") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'currentRegion' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("currentRegion") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'transportMode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("transportMode") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'houseAirwayBill' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("houseAirwayBill") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'parcelTrackingNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("parcelTrackingNumber") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'airwayMasterNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("airwayMasterNumber") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'billOfLadingNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("billOfLadingNumber") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'proNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("proNumber") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'manifest' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("manifest") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'exclude' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("exclude") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'sourceLink' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sourceLink") AS BIGINT) AS nulls FROM shipments
UNION ALL
SELECT 'order_products' AS table_name, 'orderIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orderIdentifier") AS BIGINT) AS nulls FROM order_products
UNION ALL
SELECT 'order_products' AS table_name, 'lineNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("lineNumber") AS BIGINT) AS nulls FROM order_products
UNION ALL
SELECT 'order_products' AS table_name, 'partNumber' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("partNumber") AS BIGINT) AS nulls FROM order_products
UNION ALL
SELECT 'organization_changes' AS table_name, 'organizationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("organizationIdentifier") AS BIGINT) AS nulls FROM organization_changes
UNION ALL
SELECT 'organization_changes' AS table_name, 'orgType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("orgType") AS BIGINT) AS nulls FROM organization_changes
UNION ALL
SELECT 'organization_changes' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("name") AS BIGINT) AS nulls FROM organization_changes
UNION ALL
SELECT 'organization_changes' AS table_name, 'locationIdentifier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("locationIdentifier") AS BIGINT) AS nulls FROM organization_changes
UNION ALL
SELECT 'organization_changes' AS table_name, 'changeDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("changeDate") AS BIGINT) AS nulls FROM organization_changes
UNION ALL
SELECT 'organization_changes' AS table_name, 'receivedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("receivedAt") AS BIGINT) AS nulls FROM organization_changes
