"""DataFrame -> DataFrame operators: cleaning, performance, risk, investors, chart data."""
