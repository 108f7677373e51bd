-- The instrument list under the underlyings of each delivery.
SELECT i.* REPLACE (delivery || display_name AS display_name) FROM instruments i, range(3) deliveries(delivery)
