"""Machine learning models: demand forecasting, customer segmentation and churn classification."""
