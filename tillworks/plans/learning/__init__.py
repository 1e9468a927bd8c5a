"""Models trained on order lines: margin prediction, loss risk, revenue forecasting and customer clustering."""
