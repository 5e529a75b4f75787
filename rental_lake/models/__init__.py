"""Models for prices, bookings, segments, forecasts and owner blocks."""
