"""Models trained on order data: fraud, refunds, delivery time, revenue and anomalies."""
