SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering
