"""Fleet analytics on typed hourly readings: availability, energy, wind and sensor health."""
