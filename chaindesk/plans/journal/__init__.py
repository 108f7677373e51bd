"""Jobs that write and audit the records of orders, trades and positions."""
