"""Spark-native analytics for cloud network and security logs.

Raw flow, web firewall, API audit and network firewall logs are read with
declared schemas, normalised into detail views and five-minute rollups, and
summarised into dashboard panels. Everything is expressed with the DataFrame
API so that Catalyst plans the scans, shuffles and partial aggregations.
"""

__version__ = "0.1.0"
