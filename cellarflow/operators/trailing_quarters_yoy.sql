SELECT site, product_family, size, recent, prior, yoy_trend FROM yoy
