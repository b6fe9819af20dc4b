"""portflow: Spark jobs for visitor-arrival flows and quarterly output by sector.

The library cleans a delivered arrivals feed, enriches it from entry-point and
country tables, rolls it up by calendar period and derives growth, indices,
ranks, tie-keeping top lists, shares and pivots, returning chart-ready tables.
All work is expressed with the DataFrame API so that Spark plans and
distributes it.
"""

__version__ = "0.1.0"
