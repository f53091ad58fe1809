"""adrank: daily product recommendations for advertisers, on Spark.

From logs of ad impressions, clicks and product page views, adrank ranks each
active advertiser's products per day by click-through rate and by views, loads
those rankings incrementally into date-partitioned stores with rolling
retention, and answers read queries over the stores. Every job is a function
from DataFrames (or a folder of tables) to a DataFrame, so Catalyst plans the
whole job and nothing passes through the driver.
"""

__version__ = "0.1.0"
