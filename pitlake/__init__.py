"""Point-in-time activity-factor store on Spark.

Landed public activity reports (daily grid power, monthly goods-movement bills, monthly rail
freight) become observations, observations become dated feature vintages, and the vintages
feed point-in-time reads, factor blends, information coefficients and long/short backtests.
Every step is a DataFrame transformation; I/O happens only at the edges.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
