"""sentiflow: labelled-text preparation and classification on Spark.

The package turns raw short-post lines into cleaned, labelled sentences,
splits them repeatably, builds hashed term-frequency and TF-IDF features,
trains and tunes MLlib classifiers, and evaluates them with exact,
distributed ROC/AUC. Everything is expressed with DataFrame and MLlib
operations so that the same code runs on a laptop and on a large cluster.

Layout:

- ``functions``: column expressions (text cleaning, tuple-literal codec).
- ``sources``: typed readers of the landed tables and the file sinks.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: jobs that read a folder of tables and return a result table.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
