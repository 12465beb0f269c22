SELECT * FROM order_operations
