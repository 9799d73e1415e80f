SELECT * FROM velocity
