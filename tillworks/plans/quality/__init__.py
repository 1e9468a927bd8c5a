"""Data quality checks that flag and count invalid order lines without dropping them."""
