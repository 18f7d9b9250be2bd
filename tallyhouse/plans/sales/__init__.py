"""Reports on the wholesaler's customers, products, orders and staff."""
