WITH numbers AS (
    SELECT flightdate, reporting_airline, tail_number, origin, origincityname, dest, destcityname,
           cancellationcode,
           list_filter(
               [try_cast(regexp_extract(
                   COLUMNS('^(flight_n.*|.*(dep|arr)time|.*delay|cancelled|diverted|distance)$'),
                   '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE)],
               lambda x: isfinite(x))[1] AS "\0"
    FROM raw_flights
)
SELECT CASE WHEN regexp_full_match(flightdate, '\d{4}-\d\d-\d\d') AND flightdate >= '0001'
            THEN try_cast(flightdate AS DATE) END AS FlightDate,
       nullif(reporting_airline, '') AS Reporting_Airline,
       nullif(tail_number, '') AS Tail_Number,
       try_cast(trunc(flight_number_reporting_airline) AS INT) AS Flight_Number_Reporting_Airline,
       nullif(origin, '') AS Origin,
       nullif(origincityname, '') AS OriginCityName,
       nullif(dest, '') AS Dest,
       nullif(destcityname, '') AS DestCityName,
       try_cast(trunc(crsdeptime) AS INT) AS CRSDepTime,
       try_cast(trunc(deptime) AS INT) AS DepTime,
       depdelay AS DepDelay,
       try_cast(trunc(crsarrtime) AS INT) AS CRSArrTime,
       try_cast(trunc(arrtime) AS INT) AS ArrTime,
       arrdelay AS ArrDelay,
       try_cast(trunc(cancelled) AS INT) AS Cancelled,
       nullif(cancellationcode, '') AS CancellationCode,
       try_cast(trunc(diverted) AS INT) AS Diverted,
       distance AS Distance,
       carrierdelay AS CarrierDelay,
       weatherdelay AS WeatherDelay,
       nasdelay AS NASDelay,
       securitydelay AS SecurityDelay,
       lateaircraftdelay AS LateAircraftDelay
FROM numbers
