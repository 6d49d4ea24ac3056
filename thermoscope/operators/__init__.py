"""DataFrame operators of the sensor jobs: scans, watermarks, windows, alerts, counts."""
