-- Silver orders: status and exclude flag dropped, ship-to recoded, missing shipped quantity as 0.
SELECT orderIdentifier, orderType, vendorOrganizationIdentifier, buyerOrganizationIdentifier,
       shipFromLocationIdentifier,
       CASE WHEN shipToLocationIdentifier = 'LT-1' THEN 'London Track 1'
            WHEN shipToLocationIdentifier = 'LT-2' THEN 'London Track 2'
            ELSE 'Unknown' END AS shipToLocationIdentifier,
       createdDate, requestedShipDate, requestedDeliveryDate, plannedShipDate, plannedDeliveryDate,
       quantity, quantityUnits, totalValue, orderValueCurrency, lineCount,
       COALESCE(totalShippedQuantity, 0) AS totalShippedQuantity, sourceLink
FROM purchase_orders
