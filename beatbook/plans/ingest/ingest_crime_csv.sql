SELECT * FROM raw_deliveries
