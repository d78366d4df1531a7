"""curveworks: commodity-futures quote pages and snapshot files turned into
forward curves and a validated price history, as Spark jobs."""

__version__ = "0.1.0"
