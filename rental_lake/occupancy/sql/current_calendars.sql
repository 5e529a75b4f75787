SELECT DISTINCT room_id, night, available, price, currency, scraped_at
FROM calendar_scrapes
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY room_id)
