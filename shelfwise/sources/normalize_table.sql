SELECT * FROM sales_all
