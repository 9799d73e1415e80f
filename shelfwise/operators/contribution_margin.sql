SELECT * FROM margins
