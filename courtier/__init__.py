"""courtier: Spark jobs for a network of real-estate sales agents.

The library turns raw exports (agent roster, sale agreements, listing mandates),
landing folders of CSV / Excel / Parquet files and fetched market pages into a
conformed star schema (agent dimension, deal fact), monthly marts, a churn score
per agent and headline reports.  Every step is a DataFrame job; Python runs on
executors only where a file format or HTML has to be decoded.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
