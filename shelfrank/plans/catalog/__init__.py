"""Rankings, product page records and reports for the product catalog."""
