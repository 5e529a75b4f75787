-- uses: listing_cells
SELECT room_id, geohash FROM listing_cells
