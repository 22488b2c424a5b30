"""Holiday rental listings: data quality, price drivers, and the impact of rental regulations."""
