"""ledgerlens: transaction analytics as composable Spark DataFrame operators.

The library validates, cleans and loads raw transaction extracts, computes
cash-flow KPIs, backtests Holt-Winters forecasts over many daily series and
scores transactions with an Isolation Forest whose threshold is tuned with exact
ranking metrics. Every operator is a function from DataFrame to DataFrame (or a
small job over a folder of tables) that Spark plans and runs on a cluster.
"""

__version__ = "0.1.0"
