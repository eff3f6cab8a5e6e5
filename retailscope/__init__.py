"""retailscope: Spark-native analytics for online retail and marketplace data.

The library turns raw order lines, app page views and a marketplace price feed
into a cleaned sales fact, data-quality audits, growth and customer reports,
journey funnels, competitor price and stock comparisons and A/B test readouts.

Layout:

* ``sources``   declared schemas, table readers, stream readers and the shared
                output folder for written tables
* ``functions`` column expressions (money parsing, rounding, shares, bands,
                the FarmHash fingerprint used for experiment arms)
* ``operators`` lazy ``DataFrame -> DataFrame`` transformations
* ``plans``     jobs that read a folder of raw tables, run operators, write
                the tables a job promises and return its result
* ``streaming`` Structured Streaming ingestion of page views and offers
"""

__version__ = "0.3.0"
