-- Silver locations with a missing city read as 'Unknown'.
SELECT locationIdentifier, locationType, locationName, address1, COALESCE(city, 'Unknown') AS city, postalCode,
       stateProvince, country, coordinates, includeInCorrelation, geo, sourceLink
FROM locations
