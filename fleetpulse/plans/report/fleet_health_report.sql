SELECT * FROM health_report
