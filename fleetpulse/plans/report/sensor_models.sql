SELECT position_id, sensor_type, version FROM health_report
