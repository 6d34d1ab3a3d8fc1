-- Silver inventory: expiring threshold dropped, value and currency renamed.
SELECT partNumber, locationIdentifier, inventoryType, quantity, quantityUnits, value AS amount,
       valueCurrency AS currency, reservationOrders, daysOfSupply, shelfLife, reorderLevel,
       expectedLeadTime, quantityUpperThreshold, quantityLowerThreshold, daysOfSupplyUpperThreshold,
       daysOfSupplyLowerThreshold, plannerCode, velocityCode, inventoryParentType, class, segment
FROM inventory_positions
