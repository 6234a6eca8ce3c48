SELECT warehouse, product_family, size, month, cases FROM monthly_site
