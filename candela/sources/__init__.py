"""Sources and sinks: CSV, JSON, JDBC, partitioned candle tables and the exchange page source."""
