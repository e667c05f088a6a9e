"""fundlens: mutual-fund analytics on Spark.

Cleans landed NAV prices and investor transactions, builds a star-schema
warehouse with its standard reports, and computes fund performance and risk
(returns, CAGR, Sharpe and Sortino ratios, alpha and beta, drawdown, tracking
error, VaR), investor cohorts and continuity, holdings concentration and
risk-based recommendations. Every operator is a DataFrame -> DataFrame
transformation built from Spark's own expressions.
"""

__all__ = ["session", "jobs"]
