"""winback: customer-retention analytics on Spark.

From a shop's click and purchase log this package derives churn labels,
sessions and behavioural features; trains, evaluates and explains churn
models with MLlib; groups customers by recency, frequency and value or by
k-means; and prices retention campaigns into ranked target lists.

Every operator is a function from DataFrames to a DataFrame.  Plans are
declared with the DataFrame API so that Catalyst prunes columns, pushes
filters into the Parquet scan and picks join strategies; only small
statistics (a handful of numbers) ever reach the driver.
"""

from winback.config import Campaign

__all__ = ["Campaign"]
