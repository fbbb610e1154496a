"""tunestar: a Spark-native loader and analytics library for music listening logs.

Raw JSON page events and song metadata are staged into typed tables, matched to each
other and loaded into a star schema (fact ``songplays``; dimensions ``users``, ``songs``,
``artists`` and ``time``). Every transformation is a DataFrame-to-DataFrame function built
from Spark's own operators, so the work is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
