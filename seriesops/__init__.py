"""seriesops: Spark-native preparation, forecasting, drift monitoring and question answering over price series.

Every operator takes and returns DataFrames. Series are keyed by columns such as ``symbol`` and
``bar_interval`` and ordered by a timestamp; nothing is collected to the driver except model weights,
which are bounded by the number of models.
"""

__version__ = "0.1.0"
