SELECT product_family, size, month, cases FROM monthly_global
