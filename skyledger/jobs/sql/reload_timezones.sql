-- uses: zone_lookup
SELECT iata_code, timezone FROM zone_lookup
