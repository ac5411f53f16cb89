"""perfledger: per-customer investment performance on Apache Spark.

From raw balance and cash-flow feed lines it computes daily totals, balance
periods, net flows, gain or loss, day-weighted average capital and portfolio
returns, and reads and writes those tables as delimited text.  Every step is
a DataFrame transformation planned by Catalyst.
"""
