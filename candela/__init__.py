"""candela: market candle ingestion and tabular classification as Spark DataFrame operators.

Every operator takes and returns DataFrames; jobs in ``candela.plans`` and
``candela.streaming`` wire operators to tables by path.
"""

__version__ = "0.1.0"
