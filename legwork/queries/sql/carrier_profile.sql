-- uses: carrier_quadrants
SELECT airline, frequency, severity, recovery FROM carrier_quadrants
