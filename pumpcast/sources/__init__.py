"""Sources and sinks: Parquet tables, CSV lists, XLSX workbooks and HTTP."""
