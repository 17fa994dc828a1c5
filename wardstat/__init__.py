"""wardstat: hospital-capacity time series on Spark.

Daily hospital reports (COVID-19 beds, ICU load, deaths) are typed, deduplicated and
aggregated into state and national series, rankings, phases, bins, moving averages,
correlations, audits and streaming views. Every query is a lazy DataFrame plan built
from the operators in :mod:`wardstat.operators` and the column functions in
:mod:`wardstat.functions`; nothing is collected to the driver.
"""

__version__ = "0.1.0"
