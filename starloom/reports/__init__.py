"""Reports on the sales star: sales, shipping, customers and products."""
