-- Streamed silver shipments, one row per shipment: 19 columns, seven parsed times, epoch and 'Unknown' defaults.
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
