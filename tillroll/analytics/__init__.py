"""Site, staff, fuel, payment, product and customer analytics that supplement the stored reports."""
