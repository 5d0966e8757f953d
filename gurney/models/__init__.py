"""Statistical models fitted to daily facility metrics."""
