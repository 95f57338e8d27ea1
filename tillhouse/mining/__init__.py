"""Sales data mining: market basket analysis, identity resolution, segmentation and forecasting."""
