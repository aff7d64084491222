"""Machine learning on fleet data: forecasting, early warnings, segmentation and topic modelling."""
