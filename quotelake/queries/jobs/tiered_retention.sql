SELECT * FROM $maintenance_run WHERE table_name <> 'reports'
