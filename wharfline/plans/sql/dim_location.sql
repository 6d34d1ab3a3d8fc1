-- dim_location: silver locations numbered 1..N by identifier.
SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey,
       locationIdentifier, locationType, locationName, address1, city, postalCode, stateProvince,
       country, coordinates, includeInCorrelation, geo, sourceLink
FROM locations
