"""Market bars, indicators, direction models and trading signals as Spark jobs.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and output tables, ``models`` the fitted models, ``streaming`` the streaming jobs and
``plans`` the end-to-end jobs that turn an input directory into a result. ``hourly`` and
``publishing`` contain the run logic and outputs shared by batch and streaming jobs.
"""

__version__ = "0.1.0"
