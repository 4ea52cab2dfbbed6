-- the customer ids saved as a dataset version and loaded back
SELECT customer_id FROM customers
