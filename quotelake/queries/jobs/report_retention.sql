SELECT * FROM $retention_log WHERE table_name = 'reports'
