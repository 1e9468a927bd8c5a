"""Layered SQL models (staging, intermediate, marts), their data quality tests and a star schema built from them."""
