-- uses: night_history, seed_warehouse
WITH nights AS (
    SELECT market_id, night, CAST(status = 'occupied_inferred' AS INT) AS booked
    FROM night_history JOIN listing_markets USING (room_id)
    WHERE status IN ('occupied_inferred', 'vacant', 'open_future')
), periods AS (
    SELECT event_id, market_id, demand,
        count(*) FILTER (night BETWEEN start_date AND end_date) AS event_nights,
        count(*) FILTER (start_date - night BETWEEN 1 AND 28) AS baseline_nights,
        avg(booked) FILTER (night BETWEEN start_date AND end_date) AS event_occupancy,
        avg(booked) FILTER (start_date - night BETWEEN 1 AND 28) AS baseline_occupancy
    FROM seed_warehouse SEMI JOIN markets USING (market_id) LEFT JOIN nights USING (market_id)
    GROUP BY ALL
)
SELECT *, event_occupancy / nullif(baseline_occupancy, 0) AS occupancy_ratio FROM periods
