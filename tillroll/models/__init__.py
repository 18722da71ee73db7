"""Statistical models for quantity sold, demand forecasting, wait times and customer segmentation."""
