SELECT * FROM search_snapshots
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY as_of DESC, market_id) = 1
