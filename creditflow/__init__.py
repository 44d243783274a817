"""creditflow: transaction data to customer credit decisions on Apache Spark.

The library turns a raw transaction landing log into per-customer recency,
frequency and monetary (RFM) features, cleans and encodes them, derives a
proxy high-risk label by segmenting customers, trains and compares
classifiers, and turns a high-risk probability into a credit score, a risk
grade and an approval recommendation, in batch or over a stream of scoring
requests.  Everything is written against the DataFrame API so Catalyst plans
it and the work spreads across a cluster.
"""

__version__ = "0.1.0"
