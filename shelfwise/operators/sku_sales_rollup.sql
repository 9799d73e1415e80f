SELECT * FROM rollup
