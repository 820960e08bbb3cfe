"""Sources and sinks: measurement tables, workbook scans, JSON result files."""
