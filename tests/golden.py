"""Hand-derived cases for the return report.

Periods last 0, 4 or 8 days, so every finite weight is exact in binary and
the order of summation cannot change a result.  Customer ids and amounts are
made up for the tests.
"""

BALANCE_LINES = [
    "c01,a,x,2024-01-09,x,1300",
    "c01,a,x,2024-01-01,x,600",
    "c01,b,x,2024-01-01,x,400",
    "c01,a,x,2024-01-05,x,9999",
    "c02,a,x,2024-01-01,x,1000",
    "c02,a,x,2024-01-09,x,1100",
    "c04,a,x,2024-01-01,x,1000",
    "c04,a,x,2024-01-09,x,1200",
    "c05,a,x,2024-01-01,x,1000",
    "c05,a,x,2024-01-09,x,1200",
    "c06,a,x,2024-01-01,x,1000",
    "c06,a,x,2024-01-09,x,1200",
    "c07,a,x,2024-01-01,x,1000",
    "c08,a,x,2024-01-01,x,1000",
    "c09,a,x,2024-01-01,x,1000",
    "c10,a,x,2024-01-01,x,1000",
    "c11,a,x,2024-01-01,x,1000",
    "c11,a,x,2024-01-09,x,1000",
    "c12,a,x,2024-02-27,x,10000000",
    "c12,a,x,2024-03-02,x,12500000",
    "c13,a,x,2024-01-01,x,1000",
    "c13,a,x,2024-01-09,x,900",
    "c14,a,x,2024-01-01,x,1000",
    "c14,a,x,2024-01-09,x,1000",
]

FLOW_LINES = [
    "c01,a,2024-01-03,x,x,200",
    "c01,a,2024-01-03,x,x,200",
    "c01,b,2024-01-07,x,x,-200",
    "c03,a,2024-01-05,x,x,50",
    "c04,a,2024-01-09,x,x,100",
    "c05,a,2024-01-01,x,x,100",
    "c06,a,2023-12-28,x,x,100",
    "c06,a,2024-01-13,x,x,50",
    "c07,a,2024-01-01,x,x,10",
    "c08,a,2024-01-02,x,x,10",
    "c09,a,2023-12-31,x,x,10",
    "c10,a,2023-12-31,x,x,10",
    "c10,a,2024-01-03,x,x,10",
    "c11,a,2024-01-05,x,x,70",
    "c11,a,2024-01-05,x,x,-70",
    "c12,a,2024-02-29,x,x,2000000",
    "c13,a,2024-01-05,x,x,-200",
    "c14,a,2024-01-09,x,x,100",
]

# The report printed line by line, compat method.
COMPAT_REPORT = [
    "c01,2024-01-01,1000.0,2024-01-09,1300.0,200.0,100.0,250.0,0.4",
    "c02,2024-01-01,1000.0,2024-01-09,1100.0,0.0,0.0,0.0,0.0",
    "c03,null,0.0,null,0.0,50.0,-50.0,0.0,0.0",
    "c04,2024-01-01,1000.0,2024-01-09,1200.0,100.0,100.0,0.0,Infinity",
    "c05,2024-01-01,1000.0,2024-01-09,1200.0,100.0,100.0,100.0,1.0",
    "c06,2024-01-01,1000.0,2024-01-09,1200.0,150.0,50.0,125.0,0.4",
    "c07,2024-01-01,1000.0,2024-01-01,1000.0,10.0,-10.0,NaN,NaN",
    "c08,2024-01-01,1000.0,2024-01-01,1000.0,10.0,-10.0,-Infinity,0.0",
    "c09,2024-01-01,1000.0,2024-01-01,1000.0,10.0,-10.0,Infinity,-0.0",
    "c10,2024-01-01,1000.0,2024-01-01,1000.0,20.0,-20.0,NaN,NaN",
    "c11,2024-01-01,1000.0,2024-01-09,1000.0,0.0,0.0,0.0,NaN",
    "c12,2024-02-27,1.0E7,2024-03-02,1.25E7,2000000.0,500000.0,1000000.0,0.5",
    "c13,2024-01-01,1000.0,2024-01-09,900.0,-200.0,100.0,-100.0,-1.0",
    "c14,2024-01-01,1000.0,2024-01-09,1000.0,100.0,-100.0,0.0,-Infinity",
]

# flow_sum, gain_or_loss, average_capital, portfolio_return by the standard method.
STANDARD_MEASURES = {
    "c01": (200.0, 100.0, 1250.0, 0.08),
    "c02": (0.0, 100.0, 1000.0, 0.1),
    "c04": (100.0, 100.0, 1000.0, 0.1),
    "c05": (0.0, 200.0, 1000.0, 0.2),
    "c06": (0.0, 200.0, 1000.0, 0.2),
    "c11": (0.0, 0.0, 1000.0, 0.0),
    "c12": (2000000.0, 500000.0, 11000000.0, 1 / 22),
    "c13": (-200.0, 100.0, 900.0, 1 / 9),
    "c14": (100.0, -100.0, 1000.0, -0.1),
    "c03": (None, None, None, None),
    "c07": (None, None, None, None),
    "c08": (None, None, None, None),
    "c09": (None, None, None, None),
    "c10": (None, None, None, None),
}

# Summary rows of c01 (tab-separated) and the row count of each summary.
SUMMARY_ROWS_C01 = {
    "daily_balances": ["c01\t2024-01-01\t1000.0", "c01\t2024-01-05\t9999.0", "c01\t2024-01-09\t1300.0"],
    "periods": ["c01\t2024-01-01\t1000.0\t2024-01-09\t1300.0\t8"],
    "flow_totals": ["c01\t200.0"],
    "daily_flows": ["c01\t2024-01-03\t400.0", "c01\t2024-01-07\t-200.0"],
}
SUMMARY_COUNTS = {"daily_balances": 23, "periods": 13, "flow_totals": 13, "daily_flows": 16}
