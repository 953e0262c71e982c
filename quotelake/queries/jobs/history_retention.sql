SELECT * FROM $retention_log WHERE table_name = 'price_history'
