FROM {_products}
