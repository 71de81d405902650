"""Sentiment analytics for rated text on Apache Spark.

``functions``  column expressions
``operators``  DataFrame transformations
``model``      classifier training, scoring, selection and explanation
``sources``    I/O for tables, CSV files, topics and saved models
``streaming``  streaming scoring and live views
``jobs``       entry points that take input and output paths
``plans``      predefined analyses over a directory of tables
``llm``        text corpus preparation for language models (optional)
``cli``        command-line interface
"""

__version__ = "0.1.0"
