-- Silver locations: second address line dropped.
SELECT locationIdentifier, locationType, locationName, address1, city, postalCode, stateProvince,
       country, coordinates, includeInCorrelation, geo, sourceLink
FROM locations
