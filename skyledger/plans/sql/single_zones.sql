-- uses: zone_lookup
SELECT iata_code, min(timezone) AS timezone FROM zone_lookup WHERE is_known GROUP BY iata_code
