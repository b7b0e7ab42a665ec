"""End-to-end jobs and the table-level queries behind them."""
