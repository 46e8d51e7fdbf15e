SELECT DATE '2019-11-13' AS end_date
