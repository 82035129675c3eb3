FROM {_customers}
