"""Football scouting analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` batch jobs that publish tables, ``streaming`` their streaming counterparts, and
``queries`` predefined queries over a directory of input tables.
"""

from pitchledger.config import ForestSettings, HomeClub, ScrapeSettings, Season

__all__ = ["ForestSettings", "HomeClub", "ScrapeSettings", "Season"]
