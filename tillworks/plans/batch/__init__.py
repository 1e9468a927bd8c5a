"""Batch ETL that builds the sales fact table, four reports and the executive summary from CSV exports."""
