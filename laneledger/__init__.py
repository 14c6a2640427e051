"""Order-to-delivery analytics on Spark: where deliveries run late and what that costs."""

__version__ = "0.1.0"
