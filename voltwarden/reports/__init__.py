"""Fleet-wide metrics, periodic rollups and the daily safety report."""
