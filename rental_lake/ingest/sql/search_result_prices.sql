-- uses: stay_prices
SELECT * EXCLUDE (kind) FROM stay_prices WHERE kind = 'search'
