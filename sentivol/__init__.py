"""Spark jobs that relate news and social-media sentiment to asset price volatility.

The package turns landed price pages, vendor exports, comment dumps, news
articles, headlines and classifier outputs into daily features, and fits,
backtests and explains tree forecasts of daily volatility for many assets at
once.  Every job is a chain of DataFrame operators; Python workers are used
only where a per-group model fit or model inference needs them.
"""

__all__ = ["runtime", "schemas"]
