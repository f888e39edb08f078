SELECT * FROM equipment_defect WHERE NOT is_deleted AND status = 'DETECTED'
