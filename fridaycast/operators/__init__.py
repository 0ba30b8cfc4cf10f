"""DataFrame operators for panel data: long-format tables that hold any number of time series."""
