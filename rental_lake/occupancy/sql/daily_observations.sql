SELECT DISTINCT room_id, night, CAST(scraped_at AS DATE) AS as_of, available, price, scraped_at
FROM calendar_scrapes
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY room_id, CAST(scraped_at AS DATE))
