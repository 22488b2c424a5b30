"""Point-of-sale analytics for a retail chain: star schema, KPI report, trends, data quality checks and upserts."""
