"""Daily and rolling-window aggregates of the fact tables by vehicle, station, city or service desk."""
