-- Deliveries dated in March 2018, all platforms.
SELECT * FROM delivery WHERE base_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31'
