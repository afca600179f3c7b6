-- The rows of the next delivery.
SELECT * FROM user_delivery
